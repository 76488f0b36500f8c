"""Company-funding jobs: load the export, run the main hold-out experiment, cross-validate and sweep k.

The main run samples 1% of the companies (u(id, 1) < 0.01), trains on half of the
sample (u(id, 42) < 0.5), min-max scales the six features with the training
statistics, predicts each test company's status by a 5-nearest-neighbour vote
and scores every status class. The sweep repeats five-fold cross-validation of
the sample for k = 1..10 with one neighbour search per run.

Each public function takes (spark, data folder) and returns a DataFrame; the
jobs that persist results write into a new folder of the session's workspace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.hashing import unit_hash
from ..functions.text import parse_amount, trim_space
from ..operators import tuning
from ..operators.folds import assign_folds, inclusive_range_folds
from ..operators.layout import spread_scan
from ..operators.metrics import accuracy_summary, class_report, confusion_counts
from ..operators.neighbors import majority_vote, nearest_neighbors, pairwise_distances
from ..operators.sampling import (
    bernoulli_sample,
    bernoulli_sample_unseeded,
    holdout_complement,
    train_test_split,
    train_test_split_unseeded,
)
from ..operators.scaling import apply_minmax, fit_minmax, fitted_row, minmax_long
from ..session import new_run_dir, written
from ..sources.export import COMPANIES, LineLayout, classify_lines, company_rows, export_line_ids, quarantine_rows, split_lines
from ..sources.files import read_export_files
from ..sources.results import read_csv_table, read_curve_files, write_csv_table, write_curve_files
from ..streaming.arrivals import first_deliveries, parse_deliveries
from .common import EmptyTrainingError, Holdout, holdout, public_report, read_table

DIMS = 6
FIRST_FUNDING_FIELD = 16
#: Companies by market, with convertible notes, angel and private-equity money besides the usual figures.
MARKETS = LineLayout(numbers=(11, 18, 19, 32, 33, 20, 24, 26), label=4)
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 1
TRAIN_FRACTION = 0.5
SPLIT_SEED = 42
K = 5
SWEEP_KS = tuple(range(1, 11))
FOLDS = 5

PREDICTIONS_SCHEMA = "id long, name string, label string, prediction string"
REPORT_SCHEMA = "label string, support long, precision double, recall double, f1 double, accuracy double"


# ---------------------------------------------------------------- loading


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export lines: file_name, line_no, line."""
    return spread_scan(read_table(spark, data_dir, "funding_lines"))


def classified(lines: DataFrame, layout: LineLayout = COMPANIES) -> DataFrame:
    """Every export line with its id, fields, kind and parsed company values, from the fields that ``layout`` names."""
    return classify_lines(export_line_ids(lines), layout=layout)


def companies(lines: DataFrame) -> DataFrame:
    """The typed company table: id, name, features, label."""
    return company_rows(classified(lines))


def sample(lines: DataFrame) -> DataFrame:
    """The main run's repeatable 1% sample of company rows."""
    return bernoulli_sample(companies(lines), SAMPLE_FRACTION, SAMPLE_SEED)


def kept_sample(lines: DataFrame) -> DataFrame:
    """The sample as a written table, so that jobs that read it several times parse the export once."""
    return written(sample(lines), "sample")


def csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line split into its unquoted fields, with the field count."""
    return split_lines(export_lines(spark, data_dir)).select("file_name", "line_no", "fields", "n_fields")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its dense 0-based id in (file_name, line_no) order."""
    return export_line_ids(export_lines(spark, data_dir)).select("file_name", "line_no", "id")


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are neither blank, header nor valid companies, with the reason."""
    return quarantine_rows(classified(export_lines(spark, data_dir)))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total-raised amount of every non-blank, non-header line with 6+ fields, parsed or null."""
    c = classified(export_lines(spark, data_dir))
    kept = c.where(~F.col("kind").isin("blank", "header") & (F.col("n_fields") >= 6))
    raw = F.get(F.col("fields"), 5)
    return kept.select("id", raw.alias("raw"), parse_amount(raw).alias("amount"))


def write_companies(classified: DataFrame, out_dir: str, place: Sequence[str] = ()) -> DataFrame:
    """Write the typed company table and the quarantined lines under ``out_dir``; return the companies.

    What both outputs take from the classified lines is persisted, without the lines and
    their fields, and both are written from that one pass; the company table is then
    read back from its files. ``place`` names columns of the lines that companies keep.
    Rows are dealt out anew before, so however few parts the lines are read in, no task holds
    more than its share.
    """
    c = classified.select("id", "file_name", "line_no", "n_fields", "kind", "name", "features", "label").hint("rebalance").persist()
    company_rows(c, place).write.mode("errorifexists").parquet(f"{out_dir}/companies")
    quarantine_rows(c).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    c.unpersist()
    return c.sparkSession.read.parquet(f"{out_dir}/companies")


def load_companies(spark: SparkSession, lines: DataFrame, out_dir: str, layout: LineLayout = COMPANIES) -> DataFrame:
    """Number and classify export lines and write their companies and quarantine; return the companies."""
    return write_companies(classified(lines, layout), out_dir)


def load_company_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load a folder of plain export files: id, file_name, line_no, name, features and label of every company.

    Malformed lines go to the quarantine table under ``out_dir`` with their reason.
    """
    return write_companies(classify_lines(read_export_files(spark, folder)), out_dir, ["file_name", "line_no"])


def funding_companies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into a written company table (and quarantine) and return the table."""
    return load_companies(spark, export_lines(spark, data_dir), new_run_dir(spark, "companies"))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: its lines by kind (header, blank, company and each quarantine reason)."""
    c = classified(export_lines(spark, data_dir))
    counts = [F.count_if(F.col("kind") == k).cast("long").alias(f"n_{k if k != 'company' else 'company'}") for k in (
        "header", "blank", "company", "short", "bad_amount", "bad_number")]
    return c.groupBy("file_name").agg(F.count(F.lit(1)).cast("long").alias("n_lines"), *counts)


# ---------------------------------------------------------------- sampling and splitting


def bernoulli_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 1% sample: id, name, features, label."""
    return sample(export_lines(spark, data_dir))


def bernoulli_sample_unseeded_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample from Spark's unseeded generator; runs may differ."""
    return bernoulli_sample_unseeded(companies(export_lines(spark, data_dir)), SAMPLE_FRACTION)


def train_test_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample split half and half by u(id, 42): id, label, split."""
    return train_test_split(sample(export_lines(spark, data_dir)), TRAIN_FRACTION, SPLIT_SEED).select(
        "id", "label", "split"
    )


def train_test_split_unseeded_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample split by an unseeded draw: id, label, split."""
    return train_test_split_unseeded(sample(export_lines(spark, data_dir)), TRAIN_FRACTION).select(
        "id", "label", "split"
    )


def holdout_complement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled companies that are not training rows: the test set with its truth."""
    s = sample(export_lines(spark, data_dir))
    train = train_test_split(s, TRAIN_FRACTION, SPLIT_SEED).where(F.col("split") == "train")
    return holdout_complement(s, train).select("id", "name", "features", "label")


# ---------------------------------------------------------------- the main run


def main_holdout(lines: DataFrame, scale: bool = True) -> Holdout:
    """The main hold-out experiment over the sample of ``lines``."""
    return holdout(kept_sample(lines), DIMS, k=K, train_fraction=TRAIN_FRACTION, seed=SPLIT_SEED, scale=scale)


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature position: the minimum and maximum over the main run's training rows."""
    s = train_test_split(sample(export_lines(spark, data_dir)), TRAIN_FRACTION, SPLIT_SEED)
    train = s.where(F.col("split") == "train")
    stats = fit_minmax(train, DIMS)
    row = stats.first()
    if row is None or row["n_rows"] == 0:
        raise EmptyTrainingError("the training set is empty")
    return minmax_long(stats, DIMS)


def minmax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sampled company scaled with the training statistics: id, split, features."""
    s = train_test_split(sample(export_lines(spark, data_dir)), TRAIN_FRACTION, SPLIT_SEED)
    stats = fit_minmax(s.where(F.col("split") == "train"), DIMS)
    return apply_minmax(s, stats, DIMS).select("id", "split", "features")


def pairwise_distances_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every (test, training) pair of the main run over scaled features."""
    run = main_holdout(export_lines(spark, data_dir))
    return pairwise_distances(run.train, run.test, DIMS)


def nearest_neighbors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest training companies of each test company, ranked."""
    return main_holdout(export_lines(spark, data_dir)).neighbors


def majority_vote_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test company's vote: prediction and how many neighbours carry it."""
    return main_holdout(export_lines(spark, data_dir)).votes


def _with_names(run: Holdout) -> DataFrame:
    return run.predictions.join(run.split.select("id", "name"), on="id", how="inner").select("id", "name", "label", "prediction")


def funding_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted status of every held-out company next to its true status."""
    return _with_names(main_holdout(export_lines(spark, data_dir)))


def run_main(spark: SparkSession, lines: DataFrame, out_dir: str, scale: bool = True) -> tuple[DataFrame, DataFrame]:
    """Run the main experiment, write companies, predictions and the class report; return both read back."""
    comp = load_companies(spark, lines, out_dir)
    s = bernoulli_sample(comp, SAMPLE_FRACTION, SAMPLE_SEED)
    run = holdout(s, DIMS, k=K, train_fraction=TRAIN_FRACTION, seed=SPLIT_SEED, scale=scale)
    preds = run.predictions.join(s.select("id", "name"), on="id").select("id", "name", "label", "prediction")
    preds.write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    preds_back = spark.read.parquet(f"{out_dir}/predictions")
    public_report(class_report(preds_back)).write.mode("errorifexists").parquet(f"{out_dir}/report")
    return preds_back, spark.read.parquet(f"{out_dir}/report")


def funding_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main run's class report: support, precision, recall, f1 and accuracy per status."""
    _, report = run_main(spark, export_lines(spark, data_dir), new_run_dir(spark, "holdout"))
    return report


def funding_holdout_report_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main run with scaling switched off."""
    return public_report(main_holdout(export_lines(spark, data_dir), scale=False).report)


def funding_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's market predicted from nine funding figures: the hold-out report over all companies."""
    rows = load_companies(spark, export_lines(spark, data_dir), new_run_dir(spark, "markets"), MARKETS)
    return public_report(holdout(rows, 1 + len(MARKETS.numbers), k=K, train_fraction=TRAIN_FRACTION, seed=SPLIT_SEED).report)


def class_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored classes: distinct true labels of the main run's test rows."""
    split = train_test_split(sample(export_lines(spark, data_dir)), TRAIN_FRACTION, SPLIT_SEED)
    return split.where(F.col("split") == "test").select("label").distinct()


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_test, n_correct and accuracy of the main run."""
    return accuracy_summary(main_holdout(export_lines(spark, data_dir)).predictions)


def confusion_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (true, predicted) status pair of the main run."""
    return confusion_counts(main_holdout(export_lines(spark, data_dir)).predictions)


def funding_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row log of the main run's counts, from one aggregate over the lines and one over the votes."""
    lines = export_lines(spark, data_dir)
    c = classified(lines)
    sampled = (F.col("kind") == "company") & (
        F.col("id").isNotNull()
    )
    in_sample = sampled & (unit_hash("id", SAMPLE_SEED) < SAMPLE_FRACTION)
    in_train = in_sample & (unit_hash("id", SPLIT_SEED) < TRAIN_FRACTION)
    row = c.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "header").alias("n_header"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
        F.count_if(F.col("kind") == "company").alias("n_companies"),
        F.count_if(F.col("kind").isin("short", "bad_amount", "bad_number")).alias("n_quarantined"),
        F.count_if(in_sample).alias("n_sampled"),
        F.count_if(in_train).alias("n_train"),
        F.count_if(in_sample & ~in_train).alias("n_test"),
    ).first()
    correct = accuracy_summary(main_holdout(lines).predictions).first()["n_correct"]
    names = ["n_lines", "n_header", "n_blank", "n_companies", "n_quarantined", "n_sampled", "n_train", "n_test"]
    values = [int(row[n]) for n in names] + [int(correct)]
    schema = StructType([StructField(n, LongType(), False) for n in [*names, "n_correct"]])
    return spark.createDataFrame([tuple(values)], schema)


def funding_unknown_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a status for every company (whole table) whose line gives none; writes the table."""
    lines = export_lines(spark, data_dir)
    out_dir = new_run_dir(spark, "unknown-status")
    comp = load_companies(spark, lines, out_dir)
    s = train_test_split(bernoulli_sample(comp, SAMPLE_FRACTION, SAMPLE_SEED), TRAIN_FRACTION, SPLIT_SEED)
    train = s.where((F.col("split") == "train") & (F.col("label") != "")).select("id", "features", "label")
    stats = fitted_row(fit_minmax(train, DIMS))
    train = apply_minmax(train, stats, DIMS)
    query = apply_minmax(comp.where(F.col("label") == ""), stats, DIMS)
    votes = majority_vote(nearest_neighbors(train, query.select("id", "features"), K, DIMS))
    out = votes.join(comp.select("id", "name"), on="id").select("id", "name", "prediction")
    out.write.mode("errorifexists").parquet(f"{out_dir}/predicted_status")
    return spark.read.parquet(f"{out_dir}/predicted_status")


def results_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions and the class report as CSV with a header; return the predictions read back.

    The report is scored from the predictions read back, so the search runs once. It
    is read back too, and the job fails if it changed on the way.
    """
    out_dir = new_run_dir(spark, "results")
    write_csv_table(_with_names(main_holdout(export_lines(spark, data_dir))), f"{out_dir}/predictions")
    predictions = read_csv_table(spark, f"{out_dir}/predictions", PREDICTIONS_SCHEMA)
    report = public_report(class_report(predictions)).persist()
    write_csv_table(report, f"{out_dir}/report")
    read = read_report_csv(spark, f"{out_dir}/report")
    if read.exceptAll(report).union(report.exceptAll(read)).count():
        raise ValueError(f"the class report in {out_dir}/report differs from the one written")
    report.unpersist()
    return predictions


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A class report written by :func:`results_roundtrip`, read back with its schema."""
    return read_csv_table(spark, path, REPORT_SCHEMA)


# ---------------------------------------------------------------- cross-validation and sweeps


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample in five contiguous folds by id order: id, fold."""
    return assign_folds(sample(export_lines(spark, data_dir)).select("id"), FOLDS)


def kfold_assign_inclusive_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusive raw-id fold test sets w*i <= id <= w*(i+1): (fold, id) memberships."""
    return inclusive_range_folds(sample(export_lines(spark, data_dir)).select("id"), FOLDS).select("fold", "id")


def fold_minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and position: min and max over that fold's training rows."""
    folded = tuning.make_folds(sample(export_lines(spark, data_dir)), FOLDS)
    return tuning.fold_minmax(folded, DIMS)


def _fold_predictions(lines: DataFrame, ks, scale: bool = True, scheme: str = "contiguous") -> DataFrame:
    folded = tuning.make_folds(kept_sample(lines), FOLDS, scheme=scheme)
    return tuning.fold_predictions(folded, DIMS, ks, scale=scale)


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and true label at k = 5: support, precision, recall, f1."""
    preds = _fold_predictions(export_lines(spark, data_dir), [K])
    return tuning.fold_scores(preds).select("fold", "label", "support", "precision", "recall", "f1")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold means of recall, precision and f1 per label at k = 5, with n_folds."""
    preds = _fold_predictions(export_lines(spark, data_dir), [K])
    means = tuning.fold_mean(tuning.long_metrics(tuning.fold_scores(preds)), by=("metric", "label"))
    return means.select("metric", "label", "value", "n_folds")


def _sweep(lines: DataFrame, scale: bool = True) -> DataFrame:
    return tuning.k_sweep(kept_sample(lines), DIMS, SWEEP_KS, FOLDS, scale=scale)


def _written_sweep(lines: DataFrame, folder: str) -> DataFrame:
    """The sweep as a table under ``folder``, so that its searches run once for all outputs."""
    _sweep(lines).write.parquet(f"{folder}/sweep")
    return lines.sparkSession.read.parquet(f"{folder}/sweep")


def funding_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold recall, precision and f1 per label for k = 1..10; writes the curve files."""
    folder = new_run_dir(spark, "curves")
    sweep = _written_sweep(export_lines(spark, data_dir), folder)
    write_curve_files(sweep, f"{folder}/files")
    return sweep


def funding_k_sweep_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep with scaling switched off for every metric."""
    return _sweep(export_lines(spark, data_dir), scale=False)


def k_sweep_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-mean accuracy per neighbour count 1..10."""
    return tuning.sweep_accuracy(_fold_predictions(export_lines(spark, data_dir), SWEEP_KS))


def k_sweep_reference_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep under the legacy scoring (raw-id folds, raw features for precision and f1)."""
    return tuning.legacy_scoring_sweep(kept_sample(export_lines(spark, data_dir)), DIMS, SWEEP_KS, FOLDS)


def metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and neighbour count: a map from label to score."""
    return tuning.metric_curves(_sweep(export_lines(spark, data_dir)))


def funding_metric_curve_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recall, precision and f1 curve files and return them read back in long form."""
    folder = new_run_dir(spark, "curves")
    write_curve_files(_written_sweep(export_lines(spark, data_dir), folder), f"{folder}/files")
    return read_curve_files(spark, f"{folder}/files")


# ---------------------------------------------------------------- how much the sample matters


def funding_holdout_seed_spread(spark: SparkSession, data_dir: str, runs: int = 10) -> DataFrame:
    """Accuracy of the main run under ``runs`` pairs of sample and split seeds, the first being its own.

    All runs are groups of one search. A run without training companies has no accuracy.
    """
    comp = load_companies(spark, export_lines(spark, data_dir), new_run_dir(spark, "seeds"))
    draws = [F.when(unit_hash("id", SAMPLE_SEED + r) < SAMPLE_FRACTION, F.struct(F.lit(r).alias("run"), (unit_hash("id", SPLIT_SEED + r) < TRAIN_FRACTION).alias("trains"))) for r in range(runs)]
    folder = new_run_dir(spark, "seed-samples")
    comp.select("id", "features", "label", F.inline(F.array_compact(F.array(*draws)))).write.parquet(folder)
    drawn = spark.read.parquet(folder)
    train, test = drawn.where("trains"), drawn.where("not trains")
    stats = fit_minmax(train, DIMS, by=["run"])
    scaled, asked = (apply_minmax(side, stats, DIMS, by=["run"]) for side in (train, test))
    votes = majority_vote(nearest_neighbors(scaled, asked.select("run", "id", "features"), K, DIMS, by=["run"]), by=["run"])
    right = votes.join(test, ["run", "id"]).groupBy("run").agg(F.count_if(F.col("label") == F.col("prediction")).alias("right"))
    sizes = drawn.groupBy("run").agg(F.count_if("trains").alias("n_train"), F.count_if(~F.col("trains")).alias("n_test"))
    every = spark.range(runs).select(F.col("id").cast("int").alias("run")).join(sizes, "run", "left").join(right, "run", "left").fillna(0)
    n_correct = F.when(F.col("n_train") > 0, F.col("right"))
    share = F.when(F.col("n_test") == 0, n_correct.cast("double")).otherwise(n_correct / F.greatest("n_test", F.lit(1)))
    return every.select(
        (F.col("run") + SPLIT_SEED).alias("split_seed"), (F.col("run") + SAMPLE_SEED).alias("sample_seed"), "n_train", "n_test", n_correct.alias("n_correct"), share.alias("accuracy")
    )


# ---------------------------------------------------------------- checks over time and of new arrivals


def funding_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each year's newly funded companies are predicted from all companies first funded in earlier years.

    The year comes from the first funding date. Every year is a group of one search:
    a company trains all later years that have companies, at most one copy a year.
    """
    loaded = classified(export_lines(spark, data_dir)).where("kind = 'company'")
    date = trim_space(F.get("fields", FIRST_FUNDING_FIELD))
    year = F.year(F.when(date.rlike(r"^\d{4}-\d{2}-\d{2}$"), date.try_cast("date")))
    folder = new_run_dir(spark, "backtest")
    loaded.select("id", "features", "label", year.alias("year")).where("year is not null").write.parquet(folder)
    rows = spark.read.parquet(folder)
    years = rows.select("year").distinct()
    train = rows.withColumnRenamed("year", "first_year").join(F.broadcast(years), F.col("year") > F.col("first_year")).drop("first_year")
    test = rows.join(F.broadcast(years.agg(F.min("year").alias("first_year"))), F.col("year") > F.col("first_year")).drop("first_year")

    stats = fit_minmax(train, DIMS, by=["year"])
    scaled, asked = (apply_minmax(side, stats, DIMS, by=["year"]) for side in (train, test))
    votes = majority_vote(nearest_neighbors(scaled, asked.select("year", "id", "features"), K, DIMS, by=["year"]), by=["year"])
    labels = train.groupBy("year", "label").agg(F.count(F.lit(1)).alias("n"))
    guess = labels.groupBy("year").agg(F.sum("n").alias("n_train"), F.min(F.struct(-F.col("n"), "label")).getField("label").alias("guess"))
    scored = test.select("year", "id", "label").join(votes, ["year", "id"]).join(F.broadcast(guess), "year")
    right = F.count_if(F.col("label") == F.col("prediction"))
    n = F.count(F.lit(1))
    return scored.groupBy("year", "n_train").agg(
        n.alias("n_test"), right.alias("n_correct"), (right / n).alias("accuracy"), (F.count_if(F.col("label") == F.col("guess")) / n).alias("baseline_accuracy")
    )


def funding_arrival_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each arrived company lies from its fifth nearest exported company, over scaled features.

    Unusual or mistyped figures give large distances. Each delivered line counts once;
    with fewer than five exported companies the farthest one counts.
    """
    exported = load_companies(spark, export_lines(spark, data_dir), new_run_dir(spark, "outliers")).select("id", "features", "label")
    stats = fitted_row(fit_minmax(exported, DIMS))
    arrived = parse_deliveries(first_deliveries(read_table(spark, data_dir, "funding_arrivals"))).where("kind = 'company'")
    asked = apply_minmax(arrived.select(F.struct("source_file", "line_no").alias("id"), "name", "features"), stats, DIMS)
    near = nearest_neighbors(apply_minmax(exported, stats, DIMS), asked.select("id", "features"), K, DIMS)
    far = near.groupBy("id").agg(F.max("distance").alias("distance"))
    return asked.select("id", "name").join(far, "id").select("id.source_file", "id.line_no", "name", "distance")


# ---------------------------------------------------------------- streaming


def arrival_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines that are not valid company rows, once per line, with reason and first arrival."""
    from ..streaming.arrivals import arrival_quarantine as quarantine

    return quarantine(read_table(spark, data_dir, "funding_arrivals"))


def main_classifier(lines: DataFrame):
    """The main run's training rows, scaled and indexed for streaming classification.

    Returns a :class:`~vicinity.streaming.arrivals.StreamClassifier` holding the
    neighbour index and the training min-max statistics.
    """
    from ..operators.neighbors import build_index
    from ..streaming.arrivals import StreamClassifier

    s = train_test_split(kept_sample(lines), TRAIN_FRACTION, SPLIT_SEED)
    train = s.where(F.col("split") == "train").select("id", "features", "label")
    row = fitted_row(fit_minmax(train, DIMS))
    index = build_index(apply_minmax(train, row, DIMS), K, DIMS)
    return StreamClassifier(index, [float(v) for v in row["lo"]], [float(v) for v in row["hi"]])
