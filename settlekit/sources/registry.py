"""Kiosk registry: JSON snapshots flattened, merged to a current view and versioned.

A snapshot body is ``{family: {location: {code, name, DeployDate, RemoveDate, Status}}}``.
Parsing is ``from_json`` with a map schema, so bodies decode on the executors and the
registry never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import is_day_first_date, parse_day_first
from ..operators.ordering import global_position

#: Family names as registry keepers write them, and their codes.
FAMILIES = {"استمارات": "forms", "شهادات": "certificates", "قيدعائلى": "family_records"}

RECORD_FIELDS = ("machine_code", "name", "deploy_date", "remove_date", "status")


def flatten_entries(registry_docs: DataFrame) -> DataFrame:
    """One row per (document, family, location) entry, dates still as text.

    Arabic family names become their codes. A snapshot that isn't valid JSON, such as a
    file cut off on its way, stops the job: skipping it would bring older records back.
    """
    damaged = F.raise_error(F.concat(F.lit("damaged registry snapshot: "), F.col("doc_id").cast("string")))
    parsed = F.from_json("body", schemas.REGISTRY_BODY)
    body = F.when(F.col("body").isNotNull(), F.coalesce(parsed, damaged.cast(schemas.REGISTRY_BODY)))
    codes = F.create_map(*[F.lit(x) for pair in FAMILIES.items() for x in pair])
    families = registry_docs.select(
        "doc_id", "fetched_at", F.explode(body).alias("family", "entries")
    ).withColumn("family", F.coalesce(F.element_at(codes, F.col("family")), F.col("family")))
    return families.select(
        "doc_id",
        "fetched_at",
        "family",
        F.explode("entries").alias("location", "r"),
    ).select(
        "doc_id",
        "fetched_at",
        "family",
        "location",
        F.col("r.code").alias("machine_code"),
        F.col("r.name").alias("name"),
        F.col("r.DeployDate").alias("deploy_text"),
        F.col("r.RemoveDate").alias("remove_text"),
        F.col("r.Status").alias("status"),
    )


def flatten_registry(registry_docs: DataFrame) -> DataFrame:
    """Every record of every snapshot, dates parsed day first (malformed dates fail)."""
    return flatten_entries(registry_docs).select(
        "doc_id",
        "fetched_at",
        "family",
        "location",
        "machine_code",
        "name",
        parse_day_first("deploy_text").alias("deploy_date"),
        parse_day_first("remove_text").alias("remove_date"),
        "status",
    )


def load_registry(registry_docs: DataFrame, family: str | None = None) -> DataFrame:
    """Current registry: per (family, location) the record of the latest snapshot holding it.

    Snapshots are partial, so a key absent from a later snapshot keeps its earlier
    record. This is an upsert expressed as a max-by aggregate over the flattened
    entries; ties on fetched_at go to the larger doc_id.
    """
    flat = flatten_registry(registry_docs)
    if family is not None:
        flat = flat.filter(F.col("family") == F.lit(family))
    latest = flat.groupBy("family", "location").agg(
        F.max_by(
            F.struct(*RECORD_FIELDS, "fetched_at"),
            F.struct("fetched_at", "doc_id"),
        ).alias("r")
    )
    return latest.select(
        "family",
        "location",
        *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS],
        F.col("r.fetched_at").alias("fetched_at"),
    )


def forms_registry(registry_docs: DataFrame, family: str = "forms", trim: bool = False) -> DataFrame:
    """Lookup table for kiosk status: one row per location of one family.

    With ``trim`` the keys are trimmed of surrounding spaces; when two records
    collide after trimming, the later fetched one wins, then the greater code.
    """
    reg = load_registry(registry_docs, family)
    if not trim:
        return reg.select("location", "machine_code", "deploy_date", "remove_date")
    trimmed = reg.withColumn("location", F.trim("location"))
    return trimmed.groupBy("location").agg(
        F.max_by(
            F.struct("machine_code", "deploy_date", "remove_date"),
            F.struct("fetched_at", "machine_code"),
        ).alias("r")
    ).select("location", "r.machine_code", "r.deploy_date", "r.remove_date")


def registry_history(registry_docs: DataFrame | None, flat: DataFrame | None = None) -> DataFrame:
    """Slowly changing history: one validity interval per distinct record version.

    A version starts at the first snapshot whose record differs from the previous
    snapshot holding the key; unchanged re-fetches start nothing. Each key's window
    holds one row per snapshot that carries it, which grows with snapshots, not prints.
    ``flat`` may give already flattened entries instead of snapshot documents.
    """
    flat = flatten_registry(registry_docs) if flat is None else flat
    by_key = Window.partitionBy("family", "location").orderBy("fetched_at", "doc_id")
    rec = F.struct(*RECORD_FIELDS)
    changed = flat.withColumn("prev", F.lag(rec).over(by_key)).filter(
        F.col("prev").isNull() | ~F.col("prev").eqNullSafe(rec)
    )
    versions = changed.withColumn(
        "valid_to", F.lead("fetched_at").over(by_key)
    ).select(
        "family",
        "location",
        *RECORD_FIELDS,
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return versions


def order_registry(registry_docs: DataFrame, family: str = "forms") -> DataFrame:
    """Registry listing sorted by kiosk code then location, with a 1-based position."""
    reg = load_registry(registry_docs, family)
    ranked = global_position(reg, [F.col("machine_code"), F.col("location")])
    return ranked.select(
        "position",
        "location",
        "machine_code",
        "name",
        "deploy_date",
        "remove_date",
        "status",
    )


def registry_validation(registry_docs: DataFrame, family: str = "forms") -> DataFrame:
    """Registry defects that would multiply or misstate payments, one row per issue.

    Checks run per snapshot: malformed dates, removal before deployment, two
    locations equal after trimming, and one code under two locations.
    """
    e = flatten_entries(registry_docs).filter(F.col("family") == F.lit(family))

    def bad(text):
        return (F.col(text) != F.lit("")) & ~is_day_first_date(text)

    deploy = F.when(is_day_first_date("deploy_text"), F.try_to_date("deploy_text", "d-M-yyyy"))
    remove = F.when(is_day_first_date("remove_text"), F.try_to_date("remove_text", "d-M-yyyy"))
    per_doc_trim = Window.partitionBy("doc_id", F.trim("location"))
    per_doc_code = Window.partitionBy("doc_id", "machine_code")
    flagged = e.select(
        "doc_id",
        "location",
        "machine_code",
        (bad("deploy_text") | bad("remove_text")).alias("bad_date"),
        (deploy.isNotNull() & remove.isNotNull() & (remove < deploy)).alias("remove_before_deploy"),
        (F.count("*").over(per_doc_trim) > 1).alias("trim_collision"),
        (F.col("machine_code").isNotNull() & (F.count("*").over(per_doc_code) > 1)).alias("code_reused"),
    )
    issues = F.array(
        *[
            F.when(F.col(name), F.lit(name))
            for name in ("bad_date", "remove_before_deploy", "trim_collision", "code_reused")
        ]
    )
    return flagged.select(
        "doc_id",
        "location",
        F.explode(F.array_compact(issues)).alias("issue"),
        "machine_code",
    )
