"""Finding and masking credentials in texts.

An Aho-Corasick automaton looks for the keywords of all rules at once. A rule's pattern is tried only
where one of its keywords begins, and a match must then pass the rule's check. For tokens that carry
a checksum, that tells a real one from an example in a manual.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from wardlake.llm.corpus import whole_text, with_fields
from wardlake.llm.workers import arrow_function

# Keywords are sought in a view of the text. The second shows every lower-case hex digit as a zero,
# which gives a keyword to secrets that have no prefix.
LOWER_CASE = bytes(range(256)).lower()
HEX_SHAPE = bytes.maketrans(b"123456789abcdef", b"0" * 15)

# The digits of the encodings in which checksums are written, and the generator of the Bech32 code (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_SPANS_TYPE = "array<struct<kind string, start int, end int>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. Every match of the ASCII ``pattern`` must begin with a keyword, as seen in ``view``."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match], bool] = bool
    view: bytes = LOWER_CASE

    def __post_init__(self):
        # Hits are reported where they end, and must then also be in the order of their starts.
        if any(one in other for one, other in permutations(self.keywords, 2)):
            raise ValueError(f"a keyword of {self.kind} lies inside another")


def _number(digits: str, alphabet: str) -> int:
    return reduce(
        lambda value, digit: value * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _crc32_holds(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _number(match["checksum"], BASE62)


def _base58check_holds(match: re.Match) -> bool:
    decoded = _number(match[0], BASE58).to_bytes(82, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _bech32_holds(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    remainder = 1
    for value in (
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ):
        overflow, rest = divmod(remainder, 2**25)
        terms = (
            term for bit, term in enumerate(BECH32_GENERATOR) if overflow >> bit & 1
        )
        remainder = reduce(int.__xor__, terms, rest * 32 + value)
    return remainder == 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", view=HEX_SHAPE),
)

_CRC32_TAIL = r"(?P<body>[0-9A-Za-z]{30})(?P<checksum>[0-9A-Za-z]{6})"

FORMAT_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        f"gh[pousr]_{_CRC32_TAIL}",
        _crc32_holds,
    ),
    SecretRule("npm_token", ("npm_",), f"npm_{_CRC32_TAIL}", _crc32_holds),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        _bech32_holds,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        f"[xyzt]prv[{BASE58}]{{107}}",
        _base58check_holds,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]{64,}-----END \1-----",
    ),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class Scanner:
    """The rules, compiled into one automaton per view."""

    def __init__(self, rules: Sequence[SecretRule] = DEFAULT_RULES):
        self.rules = tuple(rules)
        self._patterns = [re.compile(rule.pattern) for rule in rules]
        self._automata = {rule.view: ahocorasick.Automaton() for rule in rules}
        for number, rule in enumerate(rules):
            automaton = self._automata[rule.view]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, (*automaton.get(keyword, ()), (number, len(keyword)))
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """The kind, start and end of each secret, by start and then in the order of the rules.

        Matches of one rule are leftmost and do not overlap, whether or not they pass its check.
        """
        one_byte_each = text.encode("ascii", "replace")
        hits = (
            (last - length + 1, number)
            for view, automaton in self._automata.items()
            for last, owners in automaton.iter(one_byte_each.translate(view).decode())
            for number, length in owners
        )
        plain = one_byte_each.decode()
        free_from = [0] * len(self.rules)
        found = []
        for start, number in hits:
            if start >= free_from[number] and (
                match := self._patterns[number].match(plain, start)
            ):
                free_from[number] = match.end()
                if self.rules[number].accepts(match):
                    found.append((start, number, match.end()))
        return [
            (self.rules[number].kind, start, end)
            for start, number, end in sorted(found)
        ]


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Every row with ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each, in code points.

    Spans of different kinds may overlap. A null or empty text has none. Nothing is shuffled.
    """

    def spans_of(texts: pa.Array) -> pa.Array:
        return pa.array(map(Scanner(rules).spans, texts.to_pylist()), _SPANS)

    return docs.withColumn(
        "secrets",
        arrow_function(docs.sparkSession, spans_of, _SPANS_TYPE)(whole_text()),
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """As ``find_secrets``, with ``mask`` in ``text`` for each run of overlapping spans. Null stays null."""

    def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
        kept, position = [], 0
        for _, start, end in spans:
            if start >= position:
                kept.append(text[position:start])
            position = max(position, end)
        return mask.join([*kept, text[position:]])

    def mask_all(texts: pa.Array) -> pa.Array:
        scanner = Scanner(rules)
        found = ((text, scanner.spans(text or "")) for text in texts.to_pylist())
        results = [
            (masked(text, spans) if spans else text, spans) for text, spans in found
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "secrets": _SPANS}))

    apply = arrow_function(
        docs.sparkSession, mask_all, f"text string, secrets {_SPANS_TYPE}"
    )
    return with_fields(docs, apply(make_valid_utf8("text")))
