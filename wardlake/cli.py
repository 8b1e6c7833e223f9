"""Run the hospital encounter jobs from a shell or a scheduler. Failed jobs exit with a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from wardlake.audit.retention import archive_history
from wardlake.audit.rollback import roll_back
from wardlake.audit.steps import build_audited_silver
from wardlake.functions.dates import timestamp_literal, utc_now
from wardlake.identity.linkage import link_patients
from wardlake.identity.merges import write_survivors
from wardlake.models.jobs import MODEL_NAMES, score_discharges, train_model
from wardlake.models.store import ModelStore
from wardlake.plans.audited import run_audited
from wardlake.plans.bronze import (
    BronzeLoader,
    read_loaded_file_log,
    quarantine_table,
    read_rows_for_files,
)
from wardlake.plans.daily import run_daily
from wardlake.plans.gold import (
    ADMISSION_TRENDS,
    backfill_hospital,
    merge_and_refresh,
    publish_gold,
)
from wardlake.plans.silver import merge_batch
from wardlake.plans.star import dimension_table, load_star
from wardlake.privacy import rotation
from wardlake.privacy.leaks import get_silver_policy
from wardlake.privacy.release import (
    DATE_SHIFTING_POLICY,
    RELEASE_POLICY,
    publish_release,
)
from wardlake.privacy.removal import erase_patients
from wardlake.quality.files import check_csv_files, check_hl7_files
from wardlake.quality.rules import encounter_rules, log_rule_report
from wardlake.registry import PACKAGES, get_all_queries, discover_queries
from wardlake.reports import REPORTS, publish_report
from wardlake.schema import SOURCE_COLUMNS
from wardlake.session import get_session
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.hl7_feed import Hl7Feed
from wardlake.sources.landing import LandingFolder
from wardlake.storage import layout
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch
from wardlake.streaming.jobs import STREAM_JOBS
from wardlake.streaming.layers import start_bronze_ingest
from wardlake.streaming.runner import Schedule

log = logging.getLogger(__name__)

FEEDS = {
    feed.name: feed for feed in (CsvFeed(), CsvFeed(match_by_name=True), Hl7Feed())
}
STREAMS = {job.__name__: job for job in STREAM_JOBS}


def daily(lake: Lake, landing: str, run_time: datetime | None) -> None:
    """Load new CSV files, then rebuild silver and gold. Pass the same run time to resume an interrupted run."""
    run_daily(
        lake.spark,
        landing,
        lake.root,
        run_time or utc_now(),
        **_get_lake_settings(lake),
    )


def daily_audited(
    lake: Lake, csv_landing: str, hl7_landing: str, run_time: datetime | None
) -> None:
    """Load both feeds, quarantine bad rows, merge silver and refresh gold, logging each step in audit.daily_steps."""
    run_audited(
        lake.spark,
        csv_landing,
        hl7_landing,
        lake.root,
        run_time or utc_now(),
        **_get_lake_settings(lake),
    )


def check_csv(lake: Lake, landing: str, strict: bool) -> None:
    """Validate each landed CSV file's header and row count, and write the results to quality.csv_files."""
    check_csv_files(
        LandingFolder(lake.spark, landing), lake.table("quality", "csv_files"), strict
    )


def check_hl7(lake: Lake, landing: str) -> None:
    """Validate each landed HL7 file against its batch trailer, and write the results to quality.hl7_files."""
    check_hl7_files(
        LandingFolder(lake.spark, landing), lake.table("quality", "hl7_files")
    )


def ingest(
    lake: Lake, landing: str, feed: str, quarantine: bool, every: str | None
) -> None:
    """Ingest new files into bronze, once or continuously."""
    quarantine_target = quarantine_table(lake.bronze) if quarantine else None
    loader = BronzeLoader(
        LandingFolder(lake.spark, landing), FEEDS[feed], lake.bronze, quarantine_target
    )
    if every:
        start_bronze_ingest(
            loader, Schedule(lake.folder("checkpoints", f"ingest_{feed}"), every)
        ).awaitTermination()
    else:
        loader.run(require_rows=not lake.bronze.exists())


def check_rows(lake: Lake) -> None:
    """Count the bronze rows that fail each quality rule, and log the counts in quality.rule_log."""
    log_rule_report(
        lake.bronze.read(), encounter_rules(), lake.table("quality", "rule_log")
    )


def silver(lake: Lake, run_time: datetime | None) -> None:
    """Rebuild silver from bronze, and log each step's counts in audit.silver_steps."""
    audit_log = lake.table("audit", "silver_steps")
    build_audited_silver(
        lake.bronze.read(),
        lake.silver,
        audit_log,
        run_time=run_time,
        policy=get_silver_policy(lake),
    )


def gold(lake: Lake, run_time: datetime | None) -> None:
    """Rebuild the three gold KPI tables from silver."""
    lake.silver.register()
    publish_gold(
        lake.spark,
        lake.silver.name,
        lake.folder("gold"),
        run_time,
        lake.database("gold"),
    )


def star(lake: Lake) -> None:
    """Update the stay fact table and its four dimension tables from silver."""
    reference_dfs = (
        lake.table("lists", name).read() for name in ("hospitals", "diagnosis_codes")
    )
    load_star(lake, lake.silver.read(), *reference_dfs)


def merge(
    lake: Lake, loaded_since: datetime, refresh_gold: bool, run_time: datetime | None
) -> None:
    """Incrementally merge files loaded since a timestamp into silver, regardless of their arrival time."""
    records = read_rows_for_files(
        lake.bronze,
        read_loaded_file_log(lake.bronze).filter(
            col("run_time") >= timestamp_literal(loaded_since)
        ),
    )
    if refresh_gold:
        merge_and_refresh(lake, records, run_time)
    else:
        with Scratch(lake.spark) as scratch:
            merge_batch(
                lake.silver, records, scratch, run_time, get_silver_policy(lake)
            )


def backfill(lake: Lake, hospital_id: str, run_time: datetime | None) -> None:
    """Recompute one hospital's admission trends from silver."""
    backfill_hospital(
        lake.silver.read(), ADMISSION_TRENDS.table_in(lake), hospital_id, run_time
    )


def report(lake: Lake, report_name: str, as_of: datetime | None) -> None:
    """Compute a report and store it in the reports database."""
    log.info(
        "%s: %d rows",
        report_name,
        publish_report(lake, report_name, as_of or utc_now()),
    )


def stream(lake: Lake, job: str, every: str | None, checkpoint: str | None) -> None:
    """Update a table by streaming the rows appended to bronze since the job's last checkpoint."""
    schedule = Schedule(lake.folder("checkpoints", checkpoint or job), every)
    STREAMS[job](lake).follow(lake.bronze, schedule).awaitTermination()


def compact(lake: Lake, layer: str) -> None:
    """Compact a layer's small files."""
    layout.compact(getattr(lake, layer))


def cluster(lake: Lake, layer: str, columns: Sequence[str]) -> None:
    """Cluster a layer by the given columns so that a filter on any of them skips most files."""
    layout.cluster(getattr(lake, layer), columns)


def rollback(lake: Lake, start: datetime, end: datetime) -> None:
    """Roll back the loads from start (inclusive) to end (exclusive), and repair silver."""
    with Scratch(lake.spark) as scratch:
        affected_stays = roll_back(
            lake.bronze, lake.silver, start, end, scratch, get_silver_policy(lake)
        )
        log.info("%d stays reverted or deleted", affected_stays.count())


def archive(lake: Lake, horizon: datetime) -> None:
    """Archive superseded and incomplete bronze records ingested up to the horizon."""
    log.info("%d rows archived", archive_history(lake.bronze, horizon))


def erase(lake: Lake, requests: str) -> None:
    """Delete the patients listed in a Parquet table of removal requests from bronze, silver and gold."""
    erase_patients(
        lake.spark.read.parquet(requests), lake, lake.table("privacy", "removal_log")
    )


def rotate(lake: Lake, salt_file: Path) -> None:
    """Move silver and the patient dimension to a new salt, which is then the lake's --pseudonym-salt-file."""
    columns_by_table = {
        table: ["patient_id"]
        for table in (lake.silver, dimension_table(lake, "patient"))
        if table.exists()
    }
    rotation.rotate(
        columns_by_table,
        lake.bronze.read().select("patient_id"),
        lake.salt,
        _read_salt(salt_file),
    )


def release(lake: Lake, release_name: str, salt_file: Path, shift_dates: bool) -> None:
    """Mask bronze records with salted pseudonyms and publish them to the release database."""
    records = lake.bronze.read().select(*SOURCE_COLUMNS)
    policy = DATE_SHIFTING_POLICY if shift_dates else RELEASE_POLICY
    publish_release(
        records, lake.table("release", release_name), policy, _read_salt(salt_file)
    )


def link(lake: Lake, notices: str) -> None:
    """Resolve a Parquet table of merge notices into identity.survivors, and link all IDs into identity.people."""
    survivors = lake.table("identity", "survivors")
    write_survivors(lake.spark.read.parquet(notices), survivors)
    with Scratch(lake.spark) as scratch:
        people = link_patients(
            lake.bronze.read(), survivors.read(), ModelStore(lake), scratch
        )
        lake.table("identity", "people").overwrite(people)


def train(lake: Lake, model: str, cutoff: date, as_of: datetime | None) -> None:
    """Train a model on data before the cutoff, evaluate it on later data, and log the score in models.scores."""
    train_model(lake, model, cutoff, (as_of or utc_now()).date())


def score(lake: Lake, since: date) -> None:
    """Score readmission risk for recent discharges with the latest model, and write to models.discharge_risks."""
    log.info("%d discharges scored", score_discharges(lake, since))


def query(
    spark: SparkSession, query_name: str, data_dir: str, output: str | None
) -> None:
    """Run a named query over a directory of Parquet datasets."""
    result = get_all_queries()[query_name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def queries() -> None:
    """List the named queries."""
    for package in PACKAGES:
        print(f"{package}:")
        for name, query_fn in discover_queries(package).items():
            print(f"  {name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


def _read_salt(path: Path | str) -> str:
    return Path(path).read_text().strip() if path else ""


COMMANDS = (
    *(
        daily,
        daily_audited,
        check_csv,
        check_hl7,
        ingest,
        check_rows,
        silver,
        gold,
        star,
        merge,
        backfill,
        report,
    ),
    *(
        stream,
        compact,
        cluster,
        rollback,
        archive,
        erase,
        rotate,
        release,
        link,
        train,
        score,
        query,
        queries,
    ),
)

# Lake settings other than the root path. All commands on the same lake must use the same values.
_LAKE_SETTINGS = ("prefix", "month_folders", "redacted", "salt")

# Maps each command parameter to its argparse name or flag and options.
_ARGUMENTS = {
    "lake": (
        "--lake",
        {
            "required": True,
            "metavar": "ROOT",
            "help": "the folder that holds all tables",
        },
    ),
    "prefix": (
        "--prefix",
        {"default": "", "help": "put before the name of every database"},
    ),
    "month_folders": (
        "--month-folders",
        {"action": "store_true", "help": "the layout for large lakes"},
    ),
    "redacted": (
        "--redacted",
        {
            "action": "store_true",
            "help": "hide doctors, and patients' details in notes",
        },
    ),
    "salt": (
        "--pseudonym-salt-file",
        {"dest": "salt", "type": _read_salt, "default": "", "metavar": "FILE"},
    ),
    "csv_landing": ("csv_landing", {}),
    "hl7_landing": ("hl7_landing", {}),
    "horizon": ("horizon", {"type": datetime.fromisoformat}),
    "checkpoint": (
        "--checkpoint",
        {"metavar": "NAME", "help": "a new name makes the job go over bronze afresh"},
    ),
    "landing": ("landing", {"help": "the folder into which hospitals deliver files"}),
    "run_time": (
        "--run-time",
        {"type": datetime.fromisoformat, "help": "in ISO 8601; now by default"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail if a file lacks a required column"},
    ),
    "feed": ("--feed", {"choices": FEEDS, "default": "csv"}),
    "quarantine": (
        "--quarantine",
        {"action": "store_true", "help": "set malformed lines aside"},
    ),
    "every": (
        "--every",
        {"metavar": "INTERVAL", "help": "keep running, such as every '5 minutes'"},
    ),
    "loaded_since": (
        "loaded_since",
        {"type": datetime.fromisoformat, "help": "in UTC; too early does no harm"},
    ),
    "refresh_gold": (
        "--refresh-gold",
        {"action": "store_true", "help": "also update the three gold tables"},
    ),
    "hospital_id": ("hospital_id", {}),
    "report_name": (
        "report_name",
        {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    ),
    "as_of": (
        "--as-of",
        {"type": datetime.fromisoformat, "help": "the moment to take for the present"},
    ),
    "job": ("job", {"choices": STREAMS}),
    "layer": ("layer", {"choices": ("bronze", "silver")}),
    "columns": ("columns", {"nargs": "+"}),
    "start": ("start", {"type": datetime.fromisoformat}),
    "end": ("end", {"type": datetime.fromisoformat}),
    "requests": ("requests", {}),
    "release_name": ("release_name", {}),
    "salt_file": (
        "--salt-file",
        {"type": Path, "required": True, "help": "a file that holds the secret salt"},
    ),
    "shift_dates": (
        "--shift-dates",
        {"action": "store_true", "help": "move each patient's dates by secret weeks"},
    ),
    "notices": ("notices", {}),
    "model": ("model", {"choices": MODEL_NAMES}),
    "cutoff": ("cutoff", {"type": date.fromisoformat}),
    "since": ("since", {"type": date.fromisoformat}),
    "query_name": ("query_name", {"choices": get_all_queries(), "metavar": "NAME"}),
    "data_dir": ("data_dir", {}),
    "output": (
        "--output",
        {"help": "a new folder for the result; without it, the first rows are shown"},
    ),
}


def _get_lake_settings(lake: Lake) -> dict:
    return {name: getattr(lake, name) for name in _LAKE_SETTINGS}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        param_names = [
            name for name in inspect.signature(command).parameters if name != "spark"
        ]
        for name in (
            [*param_names, *_LAKE_SETTINGS] if "lake" in param_names else param_names
        ):
            flag, options = _ARGUMENTS[name]
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    if "lake" in args:
        args["lake"] = Lake(get_session(), args["lake"], *map(args.pop, _LAKE_SETTINGS))
    elif "data_dir" in args:
        args["spark"] = get_session()
    command(**args)
