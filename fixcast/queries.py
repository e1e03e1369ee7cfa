"""One function per named query: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw tracker tables as ``<name>.parquet``. Each
function builds the plan over the whole tables and returns it unevaluated, except
for jobs whose work is to write tables (they write below the session's shared
folder, see ``fixcast.session``) and then return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixcast import session
from fixcast.functions import encoders
from fixcast.plans import diagnostics, evaluation, features, forecast, history, jobs, models, profile, triage
from fixcast.sources import sinks
from fixcast.streaming import state as stream_state
from fixcast.plans.features import FeaturePlan
from fixcast.plans.warehouse import Warehouse
from fixcast.schemas import FEATURES
from fixcast.sources.staging import scanned_logs, stage_tracker
from fixcast.sources.tracker import Tracker


def _warehouse(spark: SparkSession, data_dir: str, staged: bool = False) -> Warehouse:
    """The warehouse plans over ``data_dir``.

    ``staged`` writes the fact table once for plans that read it several times
    (features, rates, profiles, models); single-use plans stay one lazy plan.
    """
    stage = session.run_dir(spark, "stage") if staged else None
    return Warehouse(Tracker(spark, data_dir), stage_dir=stage)


# -- reports ---------------------------------------------------------------------
def project_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields the warehouse uses, renamed; each distinct row once."""
    return _warehouse(spark, data_dir).projected


def filter_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose status is exactly RESOLVED, CLOSED or VERIFIED."""
    return _warehouse(spark, data_dir).finished


def filter_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports not closed as exactly DUPLICATE."""
    return _warehouse(spark, data_dir).non_duplicate


# -- change-log aggregates ---------------------------------------------------------
def last_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report: latest resolution time and the actor kept at that time."""
    return _warehouse(spark, data_dir).last_resolution


def assignment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report: assignment events."""
    return _warehouse(spark, data_dir).assignment_count


def cc_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report: CC additions (CC rows minus the opening row)."""
    return _warehouse(spark, data_dir).cc_count


def latest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report: component after its latest change."""
    return _warehouse(spark, data_dir).latest_component


# -- warehouse stages --------------------------------------------------------------
def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished, non-duplicate bugs with closing time and resolver."""
    return _warehouse(spark, data_dir).cohort


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment and CC counts of cohort bugs that have both."""
    return _warehouse(spark, data_dir).activity_counts


def cohort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CC log restricted to cohort bugs."""
    return _warehouse(spark, data_dir).cohort_events("cc")


def product_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product set by the reporter in the filing edit."""
    return _warehouse(spark, data_dir).product_at_opening


def os_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and OS set together in the filing edit."""
    return _warehouse(spark, data_dir).os_at_opening


def cohort_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort bugs with latest component and assignee-reporter pair."""
    return _warehouse(spark, data_dir).cohort_component


def pair_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort bugs per ordered assignee-reporter pair."""
    return _warehouse(spark, data_dir).pair_collaboration


def pair_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's largest bug, its component and the pair's size."""
    return _warehouse(spark, data_dir).pair_representative


def bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bugs fact table, one bug per assignee-reporter pair."""
    return _warehouse(spark, data_dir).bugs("pair")


def bugs_all_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bugs fact table at bug grain."""
    return _warehouse(spark, data_dir).bugs("bug")


def assignee_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each assignee's bugs that ended FIXED."""
    return _warehouse(spark, data_dir).assignee_success()


def reporter_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each reporter's bugs that ended FIXED."""
    return _warehouse(spark, data_dir).reporter_success()


def success_rates_all_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person and role, fix rates over every qualifying bug."""
    return _warehouse(spark, data_dir, staged=True).success_rates_by_role("bug")


def bugs_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bugs joined with both success rates."""
    return _warehouse(spark, data_dir, staged=True).bugs_with_rates("pair")


# -- input staging -------------------------------------------------------------------
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the eleven raw tables as typed tables; return every valid log row."""
    staged_dir = session.run_dir(spark, "staged")
    stage_tracker(Tracker(spark, data_dir), staged_dir)
    return scanned_logs(spark, staged_dir)


# -- diagnostics -------------------------------------------------------------------------
def resolution_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bugs whose latest resolution time has several actors."""
    return diagnostics.resolution_ties(Tracker(spark, data_dir).log("resolution"))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports counted by the first rule that keeps them out of the bugs table."""
    return diagnostics.cohort_attrition(_warehouse(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, nulls, orphans and early rows per raw change log."""
    return diagnostics.log_quality_report(Tracker(spark, data_dir))


# -- features ------------------------------------------------------------------------------
def _features(spark: SparkSession, data_dir: str) -> FeaturePlan:
    return FeaturePlan(_warehouse(spark, data_dir, staged=True))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and components numbered by first appearance in bug-id order."""
    return _features(spark, data_dir).dictionary


def open_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each bug stayed open."""
    return bugs(spark, data_dir).select("bug_id", encoders.open_time().alias("open_time"))


def encode_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training label: 1 for an outcome of exactly FIXED."""
    return bugs(spark, data_dir).select("bug_id", "outcome", encoders.label("outcome").alias("label"))


def encode_exhaustive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and component codes from the category dictionary."""
    plan = _features(spark, data_dir)
    rows, dictionary = plan.rows, plan.dictionary
    coded = features.encode_exhaustive(rows, dictionary, "product", "product_code")
    coded = features.encode_exhaustive(coded, dictionary, "component", "component_code")
    return coded.select("bug_id", "product_code", "component_code")


def encode_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system family codes by leftmost keyword."""
    return bugs(spark, data_dir).select("bug_id", "os", encoders.os_code("os").alias("os_code"))


def self_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where the reporter resolved their own bug."""
    return bugs(spark, data_dir).select("bug_id", encoders.self_resolved().alias("equal"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and ten unscaled features per bug."""
    return _features(spark, data_dir).matrix


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features scaled to zero mean and unit population variance."""
    return features.standardize(_features(spark, data_dir).matrix)


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 50/25/25 train/validation/test membership per bug."""
    return _features(spark, data_dir).split()


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized features, label and split, stored once for all model fits."""
    return _stored_frame(spark, data_dir, "training_frame", lambda plan: plan.training_frame)


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input with rates, codes and scaler fitted on training rows only."""
    return _stored_frame(spark, data_dir, "leak_free_features", lambda plan: plan.leak_free_features)


def _stored_frame(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """The model input ``name``, built anew only when the folder's files have changed."""
    root = session.input_dir(spark, name, data_dir)
    found = sinks.latest_committed(spark, root)
    if found is None:
        found = sinks.new_version(root)
        build(_features(spark, data_dir))(store=found)
        sinks.commit(spark, found)
    return spark.read.parquet(f"{found}/{name}")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance per split and the accuracy of always guessing the majority."""
    return evaluation.majority_baseline(_features(spark, data_dir).matrix)


# -- profiles --------------------------------------------------------------------------------
def _stored_matrix(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The feature matrix written once, for statistics that take several passes."""
    out = session.run_dir(spark, job)
    return features.materialize(_features(spark, data_dir).matrix, f"{out}/feature_matrix")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of the label and each unscaled feature."""
    return profile.box_stats(_stored_matrix(spark, data_dir, "profile"))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature value beyond its box-plot whiskers."""
    return profile.box_outliers(_stored_matrix(spark, data_dir, "profile"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of variables."""
    return profile.correlation_matrix(_features(spark, data_dir).matrix)


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's correlation with the label."""
    return profile.label_correlation(_features(spark, data_dir).matrix)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles for very large inputs."""
    return profile.box_stats_approx(_features(spark, data_dir).matrix)


def profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four profile tables; return the box statistics read back."""
    out = session.run_dir(spark, "profile")
    matrix = features.materialize(_features(spark, data_dir).matrix, f"{out}/feature_matrix")
    paths = profile.profile_run(matrix, out)
    return spark.read.parquet(paths["box_stats"])


# -- warehouse jobs ---------------------------------------------------------------------------
def _built_warehouse(spark: SparkSession, data_dir: str) -> str:
    root = session.job_dir(spark, "warehouse", data_dir)
    jobs.build_warehouse(_warehouse(spark, data_dir), root)
    return root


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish bugs, reporters and assignees; return bugs read back."""
    return sinks.read_table(spark, _built_warehouse(spark, data_dir), "bugs")


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three typed curated tables; return their row counts read back."""
    return jobs.table_sink(spark, _built_warehouse(spark, data_dir))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and foreign-key violations of the curated tables."""
    return jobs.constraint_check(_warehouse(spark, data_dir, staged=True))


def sql_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star join of the stored curated tables, run as SQL."""
    return jobs.sql_source(spark, _built_warehouse(spark, data_dir))


# -- models ----------------------------------------------------------------------------------------
def _model_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, models.ModelStore]:
    frame = training_frame(spark, data_dir)
    return frame, models.ModelStore(spark, f"{session.shared_root(spark)}/fixcast/models")


def _test_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    frame, store = _model_inputs(spark, data_dir)
    fitted = models.fit(name, frame, store=store)
    return fitted.score(frame.where(F.col("split") == "test"))


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes scores of the test bugs."""
    return _test_scores(spark, data_dir, "naive_bayes").select("bug_id", "label", "score", "prediction")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic-regression scores of the test bugs."""
    return _test_scores(spark, data_dir, "logistic_regression").select("bug_id", "label", "score", "prediction")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest scores of the test bugs."""
    return _test_scores(spark, data_dir, "random_forest").select("bug_id", "label", "score", "prediction")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted-trees scores of the test bugs."""
    return _test_scores(spark, data_dir, "gradient_boosting").select("bug_id", "label", "score", "prediction")


def rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel-SVM margins and classes of the test bugs."""
    return _test_scores(spark, data_dir, "rbf_svm").select("bug_id", "label", "margin", "prediction")


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel-SVM margins with their calibrated probabilities."""
    return _test_scores(spark, data_dir, "rbf_svm").select("bug_id", "label", "margin", "score", "prediction")


def neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-network scores of the test bugs."""
    return _test_scores(spark, data_dir, "neural_network").select("bug_id", "label", "score", "prediction")


# -- evaluation --------------------------------------------------------------------------------------
def _naive_bayes_predictions(spark: SparkSession, data_dir: str, splits: tuple[str, ...]) -> DataFrame:
    frame, store = _model_inputs(spark, data_dir)
    fitted = models.fit("naive_bayes", frame, store=store)
    return evaluation.predictions({"naive_bayes": fitted.score(frame.where(F.col("split").isin(*splits)))})


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test scores of all six models."""
    frame, store = _model_inputs(spark, data_dir)
    fitted = jobs.fit_all(frame, models.Settings(), store)
    rows = frame.where(F.col("split").isin("validation", "test"))
    return jobs.score_all(fitted, rows).select("model", "bug_id", "split", "label", "score", "prediction")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes accuracy on the validation and test splits."""
    preds = _naive_bayes_predictions(spark, data_dir, ("validation", "test"))
    return evaluation.accuracy(preds)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the naive Bayes test scores."""
    return evaluation.roc_curve(_naive_bayes_predictions(spark, data_dir, ("test",)))


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the naive Bayes ROC curve."""
    return evaluation.auc(_naive_bayes_predictions(spark, data_dir, ("test",)))


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the naive Bayes ROC curve from at most 1000 score bins."""
    return evaluation.auc_binned(_naive_bayes_predictions(spark, data_dir, ("test",)), "naive_bayes")


def prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model's test predictions with its accuracy; return them read back."""
    out = session.job_dir(spark, "test_run", data_dir)
    frame, store = _model_inputs(spark, data_dir)
    jobs.test_run(frame, out, store=store)
    parts = []
    for name in models.MODEL_NAMES:
        rows, _ = sinks.read_predictions(spark, f"{out}/predictions", name)
        parts.append(rows.select(F.lit(name).alias("model"), "bug_id", "prediction"))
    return reduce(DataFrame.unionByName, parts)


def calibration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy of the six models."""
    frame, store = _model_inputs(spark, data_dir)
    return jobs.calibration_run(frame, store=store)


def test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and AUC of the six models; predictions and ROC points saved."""
    frame, store = _model_inputs(spark, data_dir)
    return jobs.test_run(frame, session.job_dir(spark, "test_run", data_dir), store=store)


def leak_free_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test job over model input fitted on training rows only."""
    frame = leak_free_features(spark, data_dir)
    store = models.ModelStore(spark, f"{session.shared_root(spark)}/fixcast/models")
    return jobs.test_run(frame, session.job_dir(spark, "leak_free_run", data_dir), store=store)


def calibration_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most accurate of several settings per model, on the validation split."""
    frame, store = _model_inputs(spark, data_dir)
    return jobs.calibration_sweep(frame, store=store)


# -- streams ---------------------------------------------------------------------------------------------
def stream_last_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest resolution per bug, maintained by a stream over the resolution log."""
    run = session.run_dir(spark, "stream_last_resolution")
    return stream_state.latest_resolution(
        spark, f"{data_dir}/resolution.parquet", f"{run}/state", f"{run}/checkpoint"
    )


def stream_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct assignment and CC rows per bug, maintained by a stream over both logs."""
    run = session.run_dir(spark, "stream_activity_counts")
    return stream_state.activity_counts(
        spark, f"{data_dir}/assigned_to.parquet", f"{data_dir}/cc.parquet", f"{run}/state", f"{run}/checkpoint"
    )


def stream_latest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current component per bug, maintained by a stream over the component log."""
    run = session.run_dir(spark, "stream_latest_component")
    return stream_state.latest_component(
        spark, f"{data_dir}/component.parquet", f"{run}/state", f"{run}/checkpoint"
    )


def person_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports filed, bugs resolved, CC rows and assignment events per person."""
    return diagnostics.person_activity(_warehouse(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean and quartiles of the label and each feature per split."""
    out = session.run_dir(spark, "feature_drift")
    matrix = features.materialize(_features(spark, data_dir).matrix, f"{out}/feature_matrix")
    split_rows = features.materialize(features.seeded_split(matrix, tiebreak=FEATURES), f"{out}/split_rows")
    return profile.split_profile(split_rows)


def model_scores_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy and AUC of each model per product."""
    frame, store = _model_inputs(spark, data_dir)
    fitted = jobs.fit_all(frame, models.Settings(), store)
    preds = jobs.score_all(fitted, frame.where(F.col("split") == "test"))
    products = _features(spark, data_dir).rows.select("bug_id", "product").distinct()
    # stored, as accuracy and area would each score all rows with all models again
    preds = features.materialize(preds.join(products, "bug_id"), session.run_dir(spark, "scores_by_product"))
    return evaluation.scores_by_group(preds, "product")


# -- history -------------------------------------------------------------------------------------------------
def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value a report's attribute held, from when until when."""
    return history.attribute_history(_warehouse(spark, data_dir))


def opening_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each report and its reporter when it was filed."""
    return history.opening_features(_warehouse(spark, data_dir))


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per product and status at the end of every month."""
    return history.monthly_backlog(_warehouse(spark, data_dir))


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the share of reports still open after so many days."""
    return history.time_to_resolution(_warehouse(spark, data_dir))


def workflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from status to status per product, and how long reports waited for them."""
    return history.workflow_report(_warehouse(spark, data_dir))


def release_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, severe ones, fixes and time to a fix per product and version."""
    return history.release_report(_warehouse(spark, data_dir))


def snapshot_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose current state contradicts their own change log."""
    return history.snapshot_mismatches(_warehouse(spark, data_dir))


def attribute_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each attribute known at filing says about a fix."""
    return history.attribute_information(_warehouse(spark, data_dir))


# -- triage ------------------------------------------------------------------------------------------------
def _triage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.triage_rows(_warehouse(spark, data_dir), session.run_dir(spark, "triage_rows"))


def triage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a fix for the newest finished reports and every open one.

    The open reports' scores are saved, and replace those of the last run.
    """
    out = session.run_dir(spark, "triage_scores")
    scores = features.materialize(triage.triage_run(_triage_rows(spark, data_dir)), out)
    sinks.write_tables(spark, session.job_dir(spark, "triage", data_dir), {"open_scores": scores.where("part = 'open'")})
    return scores


def recommend_resolvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five likeliest resolvers of the newest finished reports and of every open one."""
    return triage.recommend_resolvers(_triage_rows(spark, data_dir))


def triage_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person for each of these reports, nobody with more than their usual share."""
    return triage.triage_plan(_triage_rows(spark, data_dir), session.run_dir(spark, "triage_plan"))


def resolution_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of each open report to be resolved within 30 days, now and at a past moment."""
    return forecast.resolution_forecast(_warehouse(spark, data_dir), session.run_dir(spark, "resolution_forecast"))
