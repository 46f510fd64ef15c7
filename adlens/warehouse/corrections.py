"""The latest platform restatements, stored alongside staging so that every rebuild reapplies them."""

from pyspark.sql import DataFrame

from adlens.distributed.joins import BloomFilterJoin
from adlens.functions.dates import MONTH_START
from adlens.functions.frames import stack
from adlens.operators.restatements import apply_restatements, get_latest_restatements
from adlens.operators.unify import Staging, unify
from adlens.schemas import DELIVERY_METRICS, FACT_GRAIN
from adlens.session import materialize
from adlens.warehouse.staging import read_staging
from adlens.warehouse.store import Snapshot, Table, Update

APPLIED_RESTATEMENTS = Table("applied_restatements", partition_by="month_start")


def upsert_restatements(update: Update, restatements: DataFrame) -> DataFrame:
    """Upsert the latest restatement for each ad group and date, and return the newly stored ones.

    The upsert is idempotent, and a late-arriving older restatement does not overwrite a newer one.
    """
    upserts_df = materialize(
        get_latest_restatements(restatements).selectExpr("*", MONTH_START)
    )
    if update.has(APPLIED_RESTATEMENTS):
        applied_df = update.read(
            APPLIED_RESTATEMENTS, APPLIED_RESTATEMENTS.partitions_in(upserts_df)
        )
        latest_df = get_latest_restatements(stack([applied_df, upserts_df]))
        upserts_df = materialize(
            latest_df.join(applied_df, "restatement_id", "left_anti")
        )
    update.upsert(APPLIED_RESTATEMENTS, upserts_df, FACT_GRAIN)
    return upserts_df


def apply_stored_restatements(
    snapshot: Snapshot, staged: Staging | None = None
) -> DataFrame:
    """Build fact rows from ``staged`` (by default the stored staging tables) and apply all stored restatements."""
    fact = unify(staged or read_staging(snapshot))
    return (
        apply_restatements(fact, snapshot.read(APPLIED_RESTATEMENTS))
        if snapshot.has(APPLIED_RESTATEMENTS)
        else fact
    )


def compute_adjustments(snapshot: Snapshot) -> DataFrame | None:
    """Return the restatement deltas between staging and the fact table, or ``None`` if there are no restatements.

    Each restatement is a row with ``weight`` 1. Each staged row it replaces has weight -1 and negated metrics.
    """
    if not snapshot.has(APPLIED_RESTATEMENTS):
        return None
    applied_df = snapshot.read(APPLIED_RESTATEMENTS)
    replaced_df = BloomFilterJoin(
        unify(read_staging(snapshot)), applied_df, FACT_GRAIN
    ).join(applied_df, "left_semi")
    return stack(
        df.selectExpr(
            "date",
            "platform",
            f"{sign}L AS weight",
            *(f"{sign} * {name} AS {name}" for name in DELIVERY_METRICS),
        )
        for sign, df in ((1, applied_df), (-1, replaced_df))
    )


def with_restatement_ids(snapshot: Snapshot, fact: DataFrame) -> DataFrame:
    """Add each fact row's source ``restatement_id``, which is null for rows that were not restated."""
    ids_df = snapshot.read(APPLIED_RESTATEMENTS).select(*FACT_GRAIN, "restatement_id")
    return BloomFilterJoin(fact, ids_df, FACT_GRAIN).join(ids_df, "left")
