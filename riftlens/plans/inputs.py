"""Loading the stored tables a job reads, with an optional cohort selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riftlens.functions.columns import select_cohorts
from riftlens.operators import matches
from riftlens.operators.timeline import minute_timeline
from riftlens.sources.tables import read_table


def match_docs(spark: SparkSession, tables_dir: str, selector: str = "") -> DataFrame:
    return select_cohorts(read_table(spark, tables_dir, "match_docs"), selector)


def timeline_docs(spark: SparkSession, tables_dir: str, selector: str = "") -> DataFrame:
    return select_cohorts(read_table(spark, tables_dir, "timeline_docs"), selector)


def state(spark: SparkSession, tables_dir: str, selector: str = "") -> DataFrame:
    """Paired current documents per (cohort, match_id), with rejection reasons."""
    return matches.match_state(match_docs(spark, tables_dir, selector), timeline_docs(spark, tables_dir, selector))


def labelled_minutes(spark: SparkSession, tables_dir: str, selector: str = "") -> DataFrame:
    """The minute table with team 100's ``win`` label as a last column."""
    return minute_timeline(state(spark, tables_dir, selector), keep_label=True)
