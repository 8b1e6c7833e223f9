"""De-identify free text by masking all names, contact details and dates, not only the patient's.

PII is detected in three steps:

1. pattern matching: emails, links, addresses, phone numbers, record numbers, dates, sequences of
   capitalised words, and words next to a title or kinship term;
2. dictionary lookup: any word in the name of a patient or doctor in the hospital network. Only a
   fixed allowlist of lowercase common words is exempt, so more data never means less masking;
3. row-level matching: the row's own name, phone and email, in any format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
    when,
)

from wardlake.functions.text import plain_letters
from wardlake.operators.joins import salted_left_join
from wardlake.privacy.leaks import replace_whole_word
from wardlake.schema import STAY_KEY
from wardlake.storage.scratch import Scratch

REDACTION_TAGS = (
    "[NAME]",
    "[PHONE]",
    "[EMAIL]",
    "[LINK]",
    "[ADDRESS]",
    "[ID]",
    "[DATE]",
)
NAME, PHONE, EMAIL, LINK, ADDRESS, NUMBER, DATE = REDACTION_TAGS

# A capitalised word that follows one of these is treated as a person's name.
TITLES = ("dr", "doctor", "prof", "mr", "mrs", "ms", "miss", "mx", "nurse")
RELATIVES = (
    *("wife", "husband", "partner", "spouse", "mother", "father", "daughter", "son"),
    *(
        "sister",
        "brother",
        "aunt",
        "uncle",
        "niece",
        "nephew",
        "friend",
        "neighbour",
        "neighbor",
        "carer",
    ),
    *("kin", "guardian"),
)

# Dictionary lookup allowlists: names that are also common words, and clinical terms exempt even when capitalised.
COMMON_WORDS = (
    *(
        "bell",
        "black",
        "blood",
        "brown",
        "day",
        "early",
        "fair",
        "good",
        "gray",
        "green",
        "grey",
        "hand",
        "head",
    ),
    *(
        "hope",
        "june",
        "light",
        "little",
        "long",
        "low",
        "march",
        "mark",
        "may",
        "noon",
        "rash",
        "read",
        "rose",
    ),
    *(
        "sharp",
        "short",
        "small",
        "strong",
        "walker",
        "ward",
        "weeks",
        "well",
        "white",
        "will",
        "young",
    ),
)
CLINICAL_TERMS = (
    *(
        "long bone",
        "long qt",
        "long term",
        "low back",
        "low grade",
        "short term",
        "small bowel",
        "small cell",
    ),
    *("white blood", "white cell", "white matter"),
)

# Words that may be capitalised in a diagnosis, and medical suffixes. Matching words never start or continue a name.
CLINICAL_WORDS = (
    *(
        "acute",
        "atrial",
        "cell",
        "chronic",
        "diabetes",
        "diffuse",
        "disease",
        "disorder",
        "failure",
        "focal",
    ),
    *(
        "fracture",
        "heart",
        "infarction",
        "infection",
        "injury",
        "kidney",
        "latent",
        "left",
        "mild",
        "pain",
    ),
    *(
        "patient",
        "primary",
        "recurrent",
        "right",
        "secondary",
        "severe",
        "side",
        "syndrome",
        "the",
        "type",
        "with",
    ),
)
CLINICAL_SUFFIXES = (
    "algia",
    "cinoma",
    "ectomy",
    "emia",
    "itis",
    "lation",
    "osis",
    "pathy",
    "phoma",
    "rexia",
    "umonia",
)

STREET_WORDS = (
    "street",
    "st",
    "road",
    "rd",
    "avenue",
    "ave",
    "lane",
    "drive",
    "boulevard",
    "court",
    "place",
    "way",
)

_WORD = r"[\p{L}\p{M}]++"
_WORD_BOUNDARY = r"(?<=[\p{L}\p{M}])(?![\p{L}\p{M}])|(?<![\p{L}\p{M}])(?=[\p{L}\p{M}])"
_CAPITALISED = r"\p{Lu}[\p{L}\p{M}'’-]*+"
_NAME_PARTICLES = r"(?:(?:van|von|de|der|den|da|di|le|la) ){0,2}"
_PERSON_NAME = rf"{_CAPITALISED}(?:\.? {_NAME_PARTICLES}{_CAPITALISED}){{0,2}}"
_NON_NAME_WORD = rf"(?i:{'|'.join((*CLINICAL_WORDS, *TITLES))}|\p{{L}}+(?:{'|'.join(CLINICAL_SUFFIXES)}))\b"
_NAME_PART = rf"(?=\p{{Lu}}[\p{{Ll}}'’])(?!{_NON_NAME_WORD}){_CAPITALISED}"
_MONTH = (
    r"(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|(?-i:May|MAY)|june?|july?|aug(?:ust)?"
    r"|sep(?:t(?:ember)?)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)\b"
)
_DAY = r"(?:[12]\d|3[01]|0?[1-9])(?:st|nd|rd|th)?\b"
_YEAR = r"(?:19|20)\d\d\b"

# (pattern, replacement) pairs, applied in order. A bare pair of numbers, such as a blood
# pressure or pain score, is not treated as a date or phone number.
PII_PATTERNS = (
    (r"(?U)(?<![\w.%+'-])[\w.%+'-]++@[\w-]++(?:\.[\w-]++)++", EMAIL),
    (
        r"(?U)(?<![\w.%+'-])\p{L}[\w'-]*+(?:\.[\w'-]++)++ \(?at\)? \p{L}[\w-]++(?:\.\p{L}{2,}+)++",
        EMAIL,
    ),
    (r"(?i)\b(?:https?://|www\.)[^\s;,]++", LINK),
    (
        r"(?U)(?<![\d./-])(?:\d{4}([-/.])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2(?:\d{4}|\d\d))(?![-/.]?\d)",
        DATE,
    ),
    (
        rf"\b{_DAY}(?: of | |-){_MONTH}(?:\.?,?[ -]{_YEAR})?|\b{_MONTH}\.? (?:{_DAY}(?:,? {_YEAR})?|{_YEAR})",
        DATE,
    ),
    (rf"\b{_DAY}(?: of | |-)may,?[ -]{_YEAR}|\bmay (?:{_DAY},? )?{_YEAR}", DATE),
    (
        r"\b(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])(?:\d{4}|\d{6})?\b",
        DATE,
    ),
    (
        rf"(?<![\w./-])(?:(?:0?[1-9]|1[0-2])[/-]{_YEAR}|{_YEAR}-(?:0[1-9]|1[0-2])\b)(?![-/.]?\d)",
        DATE,
    ),
    (
        rf"\b\d{{1,5}}\p{{L}}? (?:{_CAPITALISED} ){{1,3}}(?i:{'|'.join(STREET_WORDS)})\b"
        rf"(?:\.?,(?: {_CAPITALISED}){{1,3}}){{0,2}}(?:,? \d{{5}}(?:-\d{{4}})?\b)?",
        ADDRESS,
    ),
    (r"\b\p{L}{1,3}\d{6,}+\b|\b\d{3}-\d\d-\d{4}\b", NUMBER),
    (
        r"(?U)(?<![\w+])(?:\+\d(?:[ ().-]{0,2}\d){7,14}|(?:\(\d{2,5}\) ?|\d{2,5}[ .-])\d{3,4}[ .-]?\d{3,4}"
        r"|0\d(?:[ .-]\d\d){4}|\d{3}-\d{4}(?! ?(?:m?[gl]|units?)\b)|\d{9,}+)(?: ?(?i:ext\.?|x) ?\d{1,5})?(?!\d)",
        PHONE,
    ),
    (
        rf"\b((?i:(?:{'|'.join(TITLES)})\.?|(?:{'|'.join(RELATIVES)})[,:]?)) {_PERSON_NAME}",
        f"$1 {NAME}",
    ),
    (r"\b((?i:(?:dr|mrs|prof)\.?|m[rsx]\.)) \p{Ll}[\p{L}\p{M}'’-]*+", f"$1 {NAME}"),
    (rf"\b((?i:the)) {_PERSON_NAME}(?= (?i:family)\b)", f"$1 {NAME}"),
    (
        rf"(?<![\p{{L}}\p{{M}}'’-]){_NAME_PART}(?: (?:\p{{Lu}}\.? )?{_NAME_PARTICLES}{_NAME_PART}){{1,5}}+",
        NAME,
    ),
    (rf"\b[OD]['’]{_CAPITALISED}(?<!(?i:clock))", NAME),
)

_PII_COLUMN_TAGS = {
    "email": EMAIL,
    "contact_number": PHONE,
    "last_name": NAME,
    "first_name": NAME,
}
_NAME_COLUMNS = ("first_name", "last_name", "attending_doctor")


def mask_pii_patterns(text: Column) -> Column:
    """Replace each match of ``PII_PATTERNS`` with its redaction tag."""
    for pattern, replacement in PII_PATTERNS:
        text = regexp_replace(text, pattern, replacement)
    return text


def build_name_dictionary(records: DataFrame) -> DataFrame:
    """Return each distinct ``word`` of two or more letters in patient and doctor names, case- and accent-folded."""
    names = records.select(explode(array(*_NAME_COLUMNS)).alias("name")).distinct()
    tokens = names.select(
        explode(regexp_extract_all("name", lit(_WORD), 0)).alias("written")
    )
    word = col("word")
    stop_words = [*TITLES, *(tag.strip("[]").lower() for tag in REDACTION_TAGS)]
    normalized = (
        tokens.distinct().select(plain_letters("written").alias("word")).distinct()
    )
    return normalized.filter((length(word) > 1) & ~word.isin(stop_words))


def _find_names_in_notes(notes: DataFrame, name_dictionary: DataFrame) -> DataFrame:
    """Return the dictionary matches to mask for each ``note_id``, in their original spelling."""
    without_terms = regexp_replace(
        "masked", rf"(?i)\b(?:{'|'.join(CLINICAL_TERMS)})\b", ""
    )
    token = explode(
        array_distinct(regexp_extract_all(without_terms, lit(_WORD), 0))
    ).alias("written")
    tokens = notes.select("note_id", token).filter(~col("written").isin(*COMMON_WORDS))
    lookup = name_dictionary.withColumn("is_name", lit(True))
    joined = salted_left_join(
        tokens.withColumn("word", plain_letters("written")),
        lookup,
        "word",
        spread_by=["note_id"],
    )
    return joined.groupBy("note_id").agg(
        collect_set(when(col("is_name"), col("written"))).alias("names")
    )


def deidentify(
    records: DataFrame, scratch: Scratch, column: str = "diagnosis_desc"
) -> DataFrame:
    """Replace PII in ``column`` with tags such as ``[NAME]`` and flag changed rows in ``masked``.

    Most texts repeat, so pattern matching and dictionary lookup run once per distinct text. The
    dictionary grows with the data, so it is joined on each word rather than broadcast.
    """
    text = col(column)
    notes = scratch.save(
        records.select(text)
        .filter(text.isNotNull())
        .distinct()
        .select(
            text,
            sha2(text, 256).alias("note_id"),
            mask_pii_patterns(text).alias("masked"),
        )
    )
    names = _find_names_in_notes(
        notes, scratch.save(build_name_dictionary(records))
    ).filter(size("names") > 0)
    masked_tokens = transform(
        split("masked", _WORD_BOUNDARY),
        lambda token: when(array_contains("names", token), NAME).otherwise(token),
    )
    masked_text = (
        when(col("names").isNull(), col("masked"))
        .otherwise(array_join(masked_tokens, ""))
        .alias("safe")
    )
    masked_notes = scratch.save(
        notes.join(names, "note_id", "left")
        .select(text, masked_text)
        .filter(col("safe") != text)
    )

    result = salted_left_join(
        records, masked_notes, column, spread_by=STAY_KEY
    ).withColumn("safe", coalesce("safe", text))
    for pii_column, tag in _PII_COLUMN_TAGS.items():
        result = result.withColumn(
            "safe", replace_whole_word(col("safe"), col(pii_column), tag)
        )
    is_masked = ~col("safe").eqNullSafe(text)
    return result.withColumns({column: col("safe"), "masked": is_masked}).select(
        *records.columns, "masked"
    )
