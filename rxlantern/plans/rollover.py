"""Annual rollover: ingest a new delivery of claim files and build next year's target list."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxlantern.functions.scores import AS_OF_YEAR
from rxlantern.models.segments import assign_segments
from rxlantern.operators.clustering import segment_order
from rxlantern.operators.history import NEW_SEGMENT
from rxlantern.operators.profiles import RFM_COLUMNS, profiles_from_raw
from rxlantern.operators.scoring import score_profiles
from rxlantern.operators.targeting import top_k_per_segment
from rxlantern.plans.stores import ClaimArchive
from rxlantern.runtime import prepare_lookup, run_in_parallel, resolve_output_dir
from rxlantern.sources import claim_files, schemas
from rxlantern.sources.provenance import record_or_verify_fingerprint
from rxlantern.sources.sinks import materialize_table, write_csv
from rxlantern.sources.tables import InputTables, read_validated_parquet


def annual_rollover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str = "claim_file_lines",
    as_of: int = AS_OF_YEAR + 1,
) -> DataFrame:
    """Ingest a delivery of claim lines, recompute scores and ranks, and compare with last year.

    ``delivery`` names a table of unparsed lines in ``data_dir``. Valid rows are appended
    idempotently to the claims in ``out_dir``, and the rest are quarantined. The result has each
    prescriber's segment and target rank, plus the prior year's values from pre-delivery data.
    """
    data = InputTables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, out_dir)}/rollover"
    lines = read_validated_parquet(spark, data.path(delivery), schemas.CLAIM_FILE_LINES)
    record_or_verify_fingerprint(
        spark, f"{folder}/claims", data.fingerprint("raw_claims")
    )
    archive = ClaimArchive(spark, f"{folder}/claims")
    _, parsed = run_in_parallel(
        spark,
        partial(archive.open, data.raw_claims),
        partial(claim_files.store_parsed, lines, f"{folder}/deliveries/{delivery}"),
    )
    valid_claims = parsed.filter("status = 'ok'").withColumnRenamed("line_id", "row_id")
    version = archive.add(delivery, valid_claims)
    # Verify that re-adding is idempotent, since a duplicate delivery would inflate every score.
    if archive.add(delivery, valid_claims) != version:
        raise RuntimeError(f"Delivery {delivery} was not recorded in {folder}/claims.")

    previous_ranked, current_ranked = run_in_parallel(
        spark,
        partial(_score_and_rank, archive.read(up_to=version - 1), data, as_of - 1),
        partial(_score_and_rank, archive.read(up_to=version), data, as_of),
    )
    previous = previous_ranked.selectExpr(
        "npi", "segment AS previous_segment", "target_rank AS previous_rank"
    )
    comparison = current_ranked.join(previous, "npi", "left").fillna(
        NEW_SEGMENT, "previous_segment"
    )
    columns = ("npi", "territory", *RFM_COLUMNS, "rfm_score", "segment", "target_rank")
    prescribers = materialize_table(comparison, f"{folder}/prescribers").select(
        *columns, *previous.columns[1:]
    )
    targets = prescribers.filter("target_rank IS NOT NULL")
    write_csv(
        targets.orderBy("territory", segment_order(), "target_rank"),
        f"{folder}/targets",
    )
    return prescribers


def _score_and_rank(raw: DataFrame, rules: InputTables, as_of: int) -> DataFrame:
    """Score and segment prescribers as of a year end, adding ``target_rank`` for top targets."""
    claims_to_date = raw.filter(col("year") <= as_of)
    profiles = profiles_from_raw(claims_to_date, rules, ["territory", *RFM_COLUMNS])
    segmented = assign_segments(score_profiles(profiles, as_of=as_of))
    target_ranks = top_k_per_segment(segmented).selectExpr(
        "npi", "rank_in_segment AS target_rank"
    )
    return segmented.join(prepare_lookup(target_ranks), "npi", "left")
