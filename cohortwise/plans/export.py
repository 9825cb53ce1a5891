"""Export of analysis results for later reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.operators import evaluate
from cohortwise.operators.prepare import union_samples
from cohortwise.plans import cohort, contrasts, severity, subtypes
from cohortwise.session import scratch_path
from cohortwise.sources.export import Export, export_inventory, read_result


def results_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the contrasts' stratum summaries (all three contrasts), balance
    plans and stratum sizes, and the score percentiles, partitioned by
    analysis and stratum; return what was written, read back from the folder.
    Readers see either all tables of a run or those of the run before."""
    output = output or scratch_path(spark, "results")
    tables = {
        "stratum_summary": contrasts.stratum_summary(spark, data_dir),
        "age_balance_plan": contrasts.age_balance_plan(spark, data_dir),
        "sex_balance_plan": contrasts.sex_balance_plan(spark, data_dir),
        "contrast_stratum_sizes": contrasts.contrast_stratum_sizes(spark, data_dir),
        "score_quantiles": cohort.score_quantiles(spark, data_dir),
    }
    with Export(spark, output) as out:
        for name, table in tables.items():
            out.write(f"analysis={name}", table)
    return export_inventory(spark, output)


WEIGHTS_SCHEMA = "feature string, value double, lo double, hi double, salient boolean, analysis string, stratum string"


def fitted_results_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the fitted results of the contrasts, the severity path and the
    subtypes to ``output``, partitioned by analysis and stratum: feature weights
    with intervals and salience, confusion counts, members' subtypes and held-out
    accuracy. Returns the feature weights read back from there.

    A weight is a contrast's coefficient, the path's mean coefficient at a
    penalty step, or a subtype's mean z-score; only contrasts have intervals."""
    output = output or scratch_path(spark, "fitted_results")
    with Export(spark, output) as out:
        save = lambda df, name: out.write(name, df, ["analysis", "stratum"])
        fitted = [(name, contrasts.Contrast(spark, data_dir, preset)) for name, preset in contrasts.PRESETS.items()]
        save(union_samples(*(evaluate.confusion_percent(c.confusion, ["stratum"]).withColumn("analysis", F.lit(name)) for name, c in fitted)), "confusion")

        path = severity.severity_regularization_path(spark, data_dir)
        path = path.withColumns({"analysis": F.lit("severity"), "stratum": F.lpad(F.col("step").cast("string"), 2, "0")}).persist()
        save(path.groupBy("analysis", "stratum").agg(F.first("c").alias("c"), F.first("mean_accuracy").alias("accuracy")), "accuracy")

        scaled, solution = subtypes.fit_subtypes(spark, data_dir)
        members = subtypes.labelled(scaled, solution).withColumns({"analysis": F.lit("subtype"), "stratum": F.col("cluster").cast("string")})
        save(members.select("analysis", "stratum", "subject_id"), "subtypes")

        profile = subtypes.profile_from(members).withColumns({"analysis": F.lit("subtype"), "stratum": F.col("cluster").cast("string")})
        none = [F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), F.lit(None).cast("boolean").alias("salient")]
        weights = union_samples(
            *(c.salient.select("feature", F.col("coef").alias("value"), "lo", "hi", "salient", F.lit(name).alias("analysis"), "stratum") for name, c in fitted),
            path.select("feature", F.col("mean_coef").alias("value"), *none, "analysis", "stratum"),
            profile.select("feature", F.col("mean_z").alias("value"), *none, "analysis", "stratum"),
        )
        save(weights, "weights")
        path.unpersist()
        for _, c in fitted:
            c.release()
    found = read_result(spark, output, "weights", WEIGHTS_SCHEMA)
    return found.select("analysis", "stratum", "feature", "value", "lo", "hi", "salient")
