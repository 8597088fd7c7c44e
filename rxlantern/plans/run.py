"""The targeting pipeline: raw claims to target lists, in persisted, resumable stages."""

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from rxlantern.functions.scores import AS_OF_YEAR, STANDARD_WEIGHTS, Weights
from rxlantern.models.score_grid import SEED, ScoreGrid
from rxlantern.models.segments import (
    SegmentModel,
    is_actionable,
    with_standardized_scores,
)
from rxlantern.operators import (
    cleaning,
    quality,
    reports,
    summary,
    targeting,
    trends,
    winback,
)
from rxlantern.operators.clustering import Centres
from rxlantern.operators.profiles import build_profiles
from rxlantern.operators.scoring import score_profiles
from rxlantern.plans import sql_reports
from rxlantern.runtime import run_in_parallel, log_findings, resolve_output_dir
from rxlantern.sources import files, schemas
from rxlantern.sources.sinks import read_csv, materialize_table, write_csv
from rxlantern.sources.stages import StageStore
from rxlantern.sources.tables import InputTables

# Stages in execution order, mapped to their upstream stages. Stages in a group run in parallel.
_STAGE_GROUPS = (
    {"clean": ()},
    {"scored": ("clean",), "series": ("clean",)},
    {"segmented": ("scored",), "reports": ("clean", "scored")},
    {"winback": ("series", "segmented")},
    {"final": ("series", "segmented")},
    {"ranked": ("final",), "full": ("final",), "annual": ("series", "final")},
    {"summary": ("clean", "segmented", "final", "winback")},
)
STAGE_INPUTS = {
    stage: inputs for group in _STAGE_GROUPS for stage, inputs in group.items()
}

_TABLE_SCHEMAS = {
    "clean": schemas.CLEAN_CLAIMS,
    "scored": schemas.SCORED_PRESCRIBERS,
    "series": schemas.ANNUAL_CLAIMS,
    "segmented": schemas.SEGMENTED_PRESCRIBERS,
    "final": schemas.FINAL_PRESCRIBERS,
    "winback": schemas.WINBACK_CANDIDATES,
}


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a targeting run.

    If ``centres`` is unset, segments are fitted from scratch. If ``database`` is set, the SQL
    tables are also published there, visible to all users of the same catalog.
    """

    as_of: int = AS_OF_YEAR
    weights: Weights = STANDARD_WEIGHTS
    centres: Centres | None = None
    seed: int = SEED
    targets_per_segment: int = targeting.TARGETS_PER_SEGMENT
    database: str | None = None


class TargetingRun:
    """Builds each stage in its own directory under ``out_dir``, from persisted upstream stages.

    Stages report data quality findings, which are logged and persisted but never fail the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        settings: RunSettings | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.stages = StageStore(spark, resolve_output_dir(spark, out_dir))
        self.settings = settings or RunSettings()

    def build(self, *stages: str, resume: bool = False) -> list[str]:
        """Build the given stages and their dependencies, or all stages if none are given.

        With ``resume``, a completed stage is reused if its input files, settings and upstream
        builds are unchanged. Returns the names of the reused stages.
        """
        required = set(stages or STAGE_INPUTS)
        if unknown := required - set(STAGE_INPUTS):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; there are {list(STAGE_INPUTS)}"
            )
        for stage in reversed(STAGE_INPUTS):
            if stage in required:
                required.update(STAGE_INPUTS[stage])
        reused = []
        for group in _STAGE_GROUPS:
            pending = [stage for stage in group if stage in required]
            reused += [
                s
                for s in pending
                if resume and self.stages.is_reusable(s, self._made_from(s))
            ]
            run_in_parallel(
                self.spark,
                *(partial(self.build_stage, s) for s in pending if s not in reused),
            )
        return reused

    def build_stage(self, stage: str) -> None:
        """Build a single stage from its persisted inputs, overwriting any existing output."""
        lineage = self._made_from(stage)
        build_fn = getattr(self, f"_build_{stage}")
        if stage == "clean":
            # Opening the tables validates their schemas, which must happen before any write.
            build_fn = partial(
                build_fn, InputTables(self.spark, self.data_dir).open_for_cleaning()
            )
        with self.stages.building(stage, lineage) as record:
            record["findings"] = build_fn(self.stages.path(stage)) or {}
        log_findings(f"Stage {stage}", record["findings"])

    def findings(self, stage: str) -> dict:
        """Return the findings recorded when the stage was built."""
        return self.stages.record(stage)["findings"]

    def read(self, stage: str) -> DataFrame:
        """Read a completed stage's output. Exports are read as strings, reports as a digest."""
        self.stages.record(stage)
        path = self.stages.path(stage)
        match stage:
            case "ranked" | "full" | "annual":
                return read_csv(self.spark, path)
            case "summary":
                return self.spark.read.text(path)
            case "reports":
                return self.spark.read.parquet(f"{path}/digest")
            case _:
                return self.spark.read.schema(_TABLE_SCHEMAS[stage]).parquet(path)

    def publish(self) -> None:
        """Publish the scored stage as ``hcp_master`` and the clean stage as ``prescriptions``."""
        sql_reports.publish(self.read("scored"), self.read("clean"))
        if self.settings.database:
            paths = (self.stages.path(stage) for stage in ("scored", "clean"))
            sql_reports.publish_views(self.spark, self.settings.database, *paths)

    def sql(self, statement: str) -> DataFrame:
        """Publish the tables and run a SQL statement against them."""
        self.publish()
        return self.spark.sql(statement)

    def ranked_targets(self) -> DataFrame:
        """Return the ranked targets with their column types, which the CSV export loses."""
        return targeting.ranked_targets(
            self.read("final"), self.settings.targets_per_segment
        )

    def _made_from(self, stage: str) -> dict[str, str]:
        if stage == "clean":
            return {
                "input": InputTables(self.spark, self.data_dir).cleaning_fingerprint()
            }
        upstream_builds = {
            name: self.stages.record(name)["build"] for name in STAGE_INPUTS[stage]
        }
        return {**upstream_builds, "settings": json.dumps(asdict(self.settings))}

    def _build_clean(self, tables: InputTables, path: str) -> dict:
        """Write the clean claims and return the cleaning metrics.

        The funnel uses a separate column-pruned scan, as observing raw rows would block pushdown.
        """
        observation = Observation()
        clean = cleaning.clean_claims(tables.raw_claims_on_all_cores(), tables).observe(
            observation, count_if(expr(quality.UNKNOWN_SPECIALTY)).alias("unknown")
        )
        _, funnel = run_in_parallel(
            self.spark,
            lambda: materialize_table(clean, path),
            quality.cleaning_funnel(tables.raw_claims).collect,
        )
        unknown_count = observation.get["unknown"]
        return {
            "raw_rows": funnel[0].dropped + funnel[0].remaining,
            "funnel": [step.asDict() for step in funnel],
            "clean_rows": funnel[-1].remaining,
            "unknown_specialty_rows": unknown_count,
            "all_specialties_known": unknown_count == 0,
        }

    def _build_scored(self, path: str) -> dict:
        profiles = build_profiles(self.read("clean"))
        scored = score_profiles(
            profiles, as_of=self.settings.as_of, weights=self.settings.weights
        )
        _, checks = run_in_parallel(
            self.spark,
            lambda: materialize_table(with_standardized_scores(scored), path),
            quality.evaluate_expectations(quality.compute_score_checks(scored)).collect,
        )
        observed = {check.check_name: check.observed for check in checks}
        return {**observed, "checks_passed": all(check.passed for check in checks)}

    def _build_series(self, path: str) -> None:
        materialize_table(trends.annual_claims(self.read("clean")), path)

    def _build_segmented(self, path: str) -> dict:
        scored = self.read("scored")
        grid = ScoreGrid.of(scored)
        if self.settings.centres is None:
            model = SegmentModel.fit(grid, self.settings.seed)
        else:
            model = SegmentModel.from_centres(grid, self.settings.centres)
        segmented = model.apply(scored)
        _, segment_rows = run_in_parallel(
            self.spark,
            lambda: materialize_table(segmented, path),
            reports.summarize_segments(segmented).collect,
        )
        model.save(self.spark, f"{path}/_model.json")
        silhouette = grid.silhouette(grid.nearest(model.centres))
        measures = ("prescribers", "avg_rfm", "avg_vol")
        return {
            "silhouette": silhouette,
            "actionable": is_actionable(silhouette),
            "segments": {
                row.segment: {name: row[name] for name in measures}
                for row in segment_rows
            },
            "order_ok": any(row.order_ok for row in segment_rows),
        }

    def _build_final(self, path: str) -> dict:
        final = materialize_table(
            trends.with_trend(self.read("segmented"), self.read("series")), path
        )
        trend_rows, checks = run_in_parallel(
            self.spark,
            reports.compute_trend_distribution(final).collect,
            quality.compute_trend_checks(final).first,
        )
        return {
            "trends": {row.trend: row.prescribers for row in trend_rows},
            "slope_null_exactly_for_single_year": not any(checks),
        }

    def _build_reports(self, path: str) -> None:
        self.publish()
        materialize_table(
            sql_reports.run_standard_reports(self.spark, path), f"{path}/digest"
        )

    def _build_winback(self, path: str) -> dict:
        lapsed = self.read("segmented").filter(winback.is_winback_candidate())
        series = self.read("series").join(lapsed, "npi", "left_semi")
        targets = winback.with_recovery(
            trends.with_trend(lapsed, series), self.settings.as_of
        )
        return (
            winback.summarize_winback(materialize_table(targets, path)).first().asDict()
        )

    def _build_ranked(self, path: str) -> None:
        write_csv(self.ranked_targets(), path)

    def _build_full(self, path: str) -> None:
        write_csv(targeting.build_full_export(self.read("final")), path)

    def _build_annual(self, path: str) -> None:
        write_csv(
            targeting.build_annual_export(self.read("series"), self.read("final")), path
        )

    def _build_summary(self, path: str) -> dict:
        counts = self.findings("clean")
        kpis = summary.compute_kpi_summary(
            self.read("final"),
            self.read("winback"),
            counts["raw_rows"],
            counts["clean_rows"],
        ).first()
        text = summary.format_kpi_summary(
            kpis, self.findings("segmented")["silhouette"]
        )
        files.write_text(self.spark, f"{path}/summary.txt", text)
        return kpis.asDict()
