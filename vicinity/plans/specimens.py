"""Specimen jobs: species from four measurements by exact 5-nearest-neighbour votes.

Labels come from a separate table that may repeat rows exactly and may miss
specimens; exact repeats count once. Specimens with a missing measurement are
left out. The whole labelled table is used: nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import tuning
from ..operators.metrics import align_predictions as align
from ..operators.neighbors import majority_vote, nearest_neighbors
from ..operators.sampling import train_test_split
from ..operators.scaling import apply_minmax, fit_minmax, fitted_row
from ..session import new_run_dir, written
from ..sources.results import write_curve_files
from .common import Holdout, cross_validation, holdout, public_report, read_table

DIMS = 4
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
K = 5
SPLIT_SEED = 42
TRAIN_FRACTION = 0.5


def measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens with all four measurements: id, features."""
    s = read_table(spark, data_dir, "specimens")
    complete = None
    for m in MEASUREMENTS:
        complete = F.col(m).isNotNull() if complete is None else complete & F.col(m).isNotNull()
    return s.where(complete).select(
        F.col("specimen_id").alias("id"), F.array(*[F.col(m).cast("double") for m in MEASUREMENTS]).alias("features")
    )


def species_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per labelled specimen: id, label, and whether it carries conflicting labels.

    Exact repeats collapse in a partially aggregated group-by on the id.
    """
    lab = read_table(spark, data_dir, "specimen_labels")
    return lab.groupBy(F.col("specimen_id").alias("id")).agg(
        F.min("species").alias("label"), (F.countDistinct("species") > 1).alias("conflict")
    )


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured specimens joined to their single label: id, features, label.

    A specimen with two different labels makes the job fail and is named in the error.
    """
    message = F.concat(F.lit("specimen "), F.col("id").cast("string"), F.lit(" has more than one label"))
    single = F.when(F.col("conflict"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    lab = species_labels(spark, data_dir).where(single).select("id", "label")
    return measured(spark, data_dir).join(lab, on="id", how="inner")


def kept_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled specimens as a written table, so that jobs that read them several times join them once."""
    return written(labelled(spark, data_dir), "labelled-specimens")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of measurements and labels; unlabelled specimens drop out."""
    return labelled(spark, data_dir).select("id", "features", "label")


def restrict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the training specimens only: a semi join of labels onto training ids."""
    train = train_test_split(labelled(spark, data_dir), TRAIN_FRACTION, SPLIT_SEED).where(F.col("split") == "train")
    lab = species_labels(spark, data_dir).select("id", "label")
    return lab.join(train.select("id"), on="id", how="left_semi")


def specimen_run(spark: SparkSession, data_dir: str, k: int = K) -> Holdout:
    """The specimen hold-out experiment."""
    return holdout(kept_labelled(spark, data_dir), DIMS, k=k, train_fraction=TRAIN_FRACTION, seed=SPLIT_SEED)


def specimen_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per species: support, precision, recall, f1, accuracy; writes predictions and the report."""
    run = specimen_run(spark, data_dir)
    out = new_run_dir(spark, "specimen-holdout")
    run.predictions.write.mode("errorifexists").parquet(f"{out}/predictions")
    from ..operators.metrics import class_report

    preds = spark.read.parquet(f"{out}/predictions")
    public_report(class_report(preds)).write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def specimen_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest training specimens of each held-out specimen, ranked."""
    return specimen_run(spark, data_dir).neighbors


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions paired with their one true label; fails on unmatched or repeated ids."""
    run = specimen_run(spark, data_dir)
    test_ids = run.split.where(F.col("split") == "test").select("id")
    lab = read_table(spark, data_dir, "specimen_labels").select(F.col("specimen_id").alias("id"), F.col("species").alias("label"))
    truth = lab.distinct().join(test_ids, on="id", how="left_semi")
    return align(run.votes.select("id", "prediction"), truth)


def neighbor_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species of every unlabelled, fully measured specimen from all labelled ones; writes the table."""
    train = kept_labelled(spark, data_dir).select("id", "features", "label")
    lab_ids = read_table(spark, data_dir, "specimen_labels").select(F.col("specimen_id").alias("id"))
    query = measured(spark, data_dir).join(lab_ids, on="id", how="left_anti")
    stats = fitted_row(fit_minmax(train, DIMS))
    nn = nearest_neighbors(apply_minmax(train, stats, DIMS), apply_minmax(query, stats, DIMS), K, DIMS)
    out = new_run_dir(spark, "specimen-classify")
    majority_vote(nn).select("id", "prediction").write.mode("errorifexists").parquet(f"{out}/predicted_species")
    return spark.read.parquet(f"{out}/predicted_species")


def specimen_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold recall, precision and f1 per species for k = 1..10; writes the curve files."""
    folder = new_run_dir(spark, "specimen-curves")
    tuning.k_sweep(kept_labelled(spark, data_dir), DIMS, tuple(range(1, 11)), 5).write.parquet(f"{folder}/sweep")
    sweep = spark.read.parquet(f"{folder}/sweep")
    write_curve_files(sweep, f"{folder}/files")
    return sweep


def specimen_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold mean recall, precision and f1 per species at k = 5."""
    return cross_validation(kept_labelled(spark, data_dir), DIMS, K)


def specimen_label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled specimens whose five nearest other specimens vote for another species, with both vote counts."""
    rows = kept_labelled(spark, data_dir).select("id", "features", "label")
    rows = apply_minmax(rows, fitted_row(fit_minmax(rows, DIMS)), DIMS)
    # One more than needed: a specimen is its own neighbour, unless enough equal ones come before it.
    found = nearest_neighbors(rows, rows.select("id", "features"), K + 1, DIMS).where("neighbor_id != id")
    nearest = Window.partitionBy("id").orderBy("rank")
    others = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= K)
    labels = others.groupBy("id").agg(F.collect_list("neighbor_label").alias("near"))
    doubtful = majority_vote(others).join(labels, "id").join(rows.select("id", "label"), "id").where("prediction != label")
    own = F.size(F.filter("near", lambda x: x == F.col("label"))).cast("int")
    return doubtful.select("id", "label", "prediction", F.col("votes").alias("n_votes"), own.alias("n_own_votes"))


def specimen_tuned_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out report with the neighbour count that cross-validation on the training specimens chooses.

    Test specimens have no part in the choice. Fewer than two training specimens are an error.
    """
    rows = kept_labelled(spark, data_dir)
    train = train_test_split(rows, TRAIN_FRACTION, SPLIT_SEED).where("split = 'train'")
    k = tuning.best_neighbors(tuning.fold_predictions(tuning.make_folds(train), DIMS, range(1, 11)))
    report = public_report(holdout(rows, DIMS, k=k, train_fraction=TRAIN_FRACTION, seed=SPLIT_SEED).report)
    return report.select("label", F.lit(k).alias("neighbors"), *report.columns[1:])


def fill_missing(rows: DataFrame, id_col: str, columns: Sequence[str], k: int = K) -> DataFrame:
    """Replace missing values of ``columns`` by the mean over the ``k`` complete rows that are most alike.

    Null, NaN and infinite values are missing. Likeness is the Euclidean distance over a
    row's known values, scaled by the complete rows. A row without any known value gets
    the means of all complete rows; without complete rows missing values become null.
    Returns the id, the columns as doubles and ``n_filled``. Ids must be unique.

    Rows that lack the same columns are one group of a single search, in which the
    missing positions count as zero on both sides.
    """
    dims = len(columns)
    values = [F.col(c).cast("double") for c in columns]
    usable = [F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v) for v in values]
    rows = rows.select(F.col(id_col).alias("id"), F.array(*usable).alias("features"))
    rows = rows.withColumn("lacks", sum((F.when(F.col("features")[i].isNull(), 2**i).otherwise(0) for i in range(dims)), F.lit(0)))
    donors, asked = rows.where("lacks = 0"), rows.where("lacks > 0")
    means = donors.agg(*[F.avg(F.col("features")[i]) for i in range(dims)]).first()
    if means[0] is None:
        filled = asked.select("id", F.lit(None).cast("array<double>").alias("mean"))
    else:
        stats = fitted_row(fit_minmax(donors, dims))

        def compared(df: DataFrame) -> DataFrame:
            known = [F.when(F.col("lacks").bitwiseAND(2**i) == 0, F.col("features")[i]).otherwise(0.0) for i in range(dims)]
            return df.withColumn("features", F.array(*known))

        nothing = 2**dims - 1
        kinds = [r[0] for r in asked.where(F.col("lacks") < nothing).select("lacks").distinct().collect()]
        scaled = apply_minmax(donors.withColumn("label", F.col("features")), stats, dims)
        copies = compared(scaled.withColumn("lacks", F.explode(F.array(*map(F.lit, kinds)).cast("array<int>"))))
        query = compared(apply_minmax(asked.where(F.col("lacks") < nothing), stats, dims))
        near = nearest_neighbors(copies, query, k, dims, by=["lacks"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbor_label"))).alias("near"))

        def mean(i: int):
            return F.aggregate("near", F.lit(0.0), lambda total, x: total + x["neighbor_label"][i]) / F.size("near")

        filled = near.select("id", F.array(*map(mean, range(dims))).alias("mean"))
        filled = filled.unionByName(asked.where(F.col("lacks") == nothing).select("id", F.array(*map(F.lit, means)).alias("mean")))
    done = [F.coalesce(F.col("features")[i], F.col("mean")[i]).alias(c) for i, c in enumerate(columns)]
    n_filled = F.when(F.col("mean").isNull(), 0).otherwise(F.bit_count("lacks")).cast("int").alias("n_filled")
    return rows.join(filled, "id", "left").select(F.col("id").alias(id_col), *done, n_filled)


def specimen_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All specimens with their missing measurements filled in from the five most similar complete ones."""
    return fill_missing(read_table(spark, data_dir, "specimens"), "specimen_id", MEASUREMENTS)
