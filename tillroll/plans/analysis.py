"""Run the full analysis pipeline, or selected stages, and write the results to an output folder."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.analyses.cleaning import (
    CLEANING_INPUT_COLUMNS,
    DEFAULT_RULES,
    CleaningRules,
)
from tillroll.plans.ingest import CLEAN_TABLE, store_clean_table
from tillroll.plans.stages import ANALYSIS_STAGES, Options, Results
from tillroll.schemas import require_columns
from tillroll.session import run_concurrently
from tillroll.sources.results import ResultStore, validate_write_mode

CLEAN_STAGE = "clean"
STAGES = (CLEAN_STAGE, *ANALYSIS_STAGES)
DEFAULT_OPTIONS = Options()


def full_analysis(
    spark: SparkSession,
    raw: DataFrame | None,
    output_folder: str,
    stages: Collection[str] = STAGES,
    mode: str = "overwrite",
    format: str = "parquet",
    rules: CleaningRules = DEFAULT_RULES,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run ``stages`` and return the stored row count (``n_rows``) for each reported ``result_name``.

    Cleaning runs once, then the other stages run concurrently. If ``clean`` is not selected, they read
    the existing clean table from the output folder, and only ``words`` requires ``raw``.
    ``mode`` and ``format`` apply to the analysis results; the clean table is always overwritten as Parquet.
    """
    _validate_request(raw, stages, mode)
    table_store = ResultStore(spark, output_folder)
    result_store = ResultStore(spark, output_folder, format)
    analyses = {
        name: stage for name, stage in ANALYSIS_STAGES.items() if name in stages
    }

    clean, row_counts = None, []
    if CLEAN_STAGE in stages:
        clean = store_clean_table(raw, table_store, rules)
        row_counts.append(_count_result_rows(CLEAN_STAGE, CLEAN_TABLE, clean))
    elif not all(stage.reads_raw for stage in analyses.values()):
        clean = table_store.read(CLEAN_TABLE)

    tasks = [
        partial(
            run_stage,
            name,
            raw if stage.reads_raw else clean,
            result_store,
            mode,
            options,
        )
        for name, stage in analyses.items()
    ]
    for (name, stage), outputs in zip(
        analyses.items(), run_concurrently(spark, *tasks)
    ):
        row_counts += [
            _count_result_rows(name, result_name, outputs[result_name])
            for result_name in stage.reported
        ]
    return reduce(DataFrame.union, row_counts)


def run_stage(
    name: str,
    table: DataFrame,
    store: ResultStore,
    mode: str = "overwrite",
    options: Options = DEFAULT_OPTIONS,
) -> Results:
    """Run one analysis stage on its input table, write its results and return the stored tables."""
    return store.write_all(ANALYSIS_STAGES[name].compute(table, options), mode)


def _count_result_rows(stage: str, result_name: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(stage).alias("stage"),
        F.lit(result_name).alias("result_name"),
        F.count("*").alias("n_rows"),
    )


def _validate_request(
    raw: DataFrame | None, stages: Collection[str], mode: str
) -> None:
    validate_write_mode(mode)
    unknown = [name for name in stages if name not in STAGES]
    if unknown or not stages:
        message = (
            f"unknown stage(s) {', '.join(unknown)}" if unknown else "no stage given"
        )
        raise ValueError(f"{message}; choose from {', '.join(STAGES)}")
    required_columns = [
        *(CLEANING_INPUT_COLUMNS if CLEAN_STAGE in stages else ()),
        *(["description"] if "words" in stages else ()),
    ]
    if required_columns and raw is None:
        raise ValueError("the stages clean and words need the raw lines")
    if required_columns:
        require_columns(raw, required_columns, "the raw line table")
