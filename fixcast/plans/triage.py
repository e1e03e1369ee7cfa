"""Triage of open reports: will it get fixed, and who should look at it?

All jobs learn from finished reports and see of each report only what was known when it
was filed (``history.opening_features``). They are checked the way they are used: the newest
quarter of the finished reports is held out, and only reports closed before the first of
those was filed are learned from.

- ``triage_run`` scores reports with a logistic regression on hashed attributes. Values and
  people the fit never saw simply add nothing to the score.
- ``recommend_resolvers`` names five people per report. Candidates come from short lists of
  who resolved reports with the same attributes, never from all pairs of reports and people.
- ``triage_plan`` hands each report to one of them, and nobody more than their usual share.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixcast.operators.ordering import global_rank, rank_within
from fixcast.plans import history
from fixcast.plans.features import materialize
from fixcast.plans.warehouse import Warehouse

YEAR = 365 * 86_400
#: Slices of the filing times in which finished reports are put in order.
ORDER_SLICES = 4096


@dataclass(frozen=True)
class TriageSettings:
    hashed_features: int = 1 << 16
    regularization: float = 0.003
    #: People kept on the list of each combination of attributes.
    list_length: int = 20
    suggestions: int = 5


def triage_rows(wh: Warehouse, folder: str) -> DataFrame:
    """Opening features of all reports with ``assignee_id`` and ``part``, stored in ``folder``.

    ``part`` is ``test`` for the newest quarter of the labelled reports, ``fit`` for those closed
    before the first test report was filed, ``open`` for open reports, and null for the rest.
    """
    closed = wh.cohort.select("bug_id", "assignee_id", "closing")
    unfinished = wh.reports.where(history.is_open()).select(F.col("id").alias("bug_id")).distinct()
    known = history.opening_features(wh).join(closed, "bug_id", "left").join(unfinished.withColumn("open", F.lit(True)), "bug_id", "left")
    known = materialize(known, f"{folder}/known")

    labelled = known.where("label is not null")
    n, first, last = labelled.agg(F.count("*"), F.min("opening"), F.max("opening")).first()
    moment = None
    if n:
        bucket = F.floor((F.col("opening") - first) * ORDER_SLICES / (last - first + 1)).cast("int")
        ranked = global_rank(labelled.select("bug_id", "opening"), [F.col("opening"), F.col("bug_id")], bucket, ORDER_SLICES)
        moment, bug = ranked.where(F.col("rank") == n - (n + 3) // 4).select("opening", "bug_id").first()
        is_test = (F.col("opening") > moment) | (F.col("opening") == moment) & (F.col("bug_id") >= bug)
    else:
        is_test = F.lit(False)
    part = (
        F.when(F.col("open"), "open")
        .when(F.col("label").isNotNull() & is_test, "test")
        .when(F.col("label").isNotNull() & (F.col("closing") < F.lit(moment)), "fit")
    )
    age = (F.lit(moment) - F.col("closing")) / YEAR
    return known.select("*", part.alias("part"), age.alias("years_before_test")).drop("open")


# -- will it get fixed? ---------------------------------------------------------------------
def _described(rows: DataFrame) -> DataFrame:
    """What the classifier sees of a report; texts and people as categories."""
    return rows.select(
        "bug_id", "part", "label", "product", "os", "component",
        F.concat_ws("/", "product", "component").alias("place"),
        F.coalesce(F.col("reporter_id").cast("string"), F.lit("")).alias("reporter"),
        F.log1p("reporter_filed").alias("filed"),
        ((F.col("reporter_fixed") + 1) / (F.col("reporter_closed") + 2)).alias("fixed_share"),
    )


def triage_run(rows: DataFrame, settings: TriageSettings = TriageSettings()) -> DataFrame:
    """``(bug_id, part, label, score, prediction)`` for the test and open reports of ``triage_rows``.

    Without two different labels to learn from, every score is the mean label, or 0.5.
    """
    described = _described(rows)
    fitted, asked = described.where("part = 'fit'"), described.where("part in ('test', 'open')")
    mean, kinds = fitted.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds == 2:
        inputs = ["product", "os", "component", "place", "reporter", "filed", "fixed_share"]
        model = Pipeline(stages=[
            FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=settings.hashed_features),
            LogisticRegression(labelCol="label", regParam=settings.regularization, standardization=False, maxIter=50),
        ]).fit(fitted)
        scored = model.transform(asked).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = asked.withColumn("score", F.lit(0.5 if mean is None else float(mean)))
    return scored.select("bug_id", "part", "label", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


# -- who should look at it? -------------------------------------------------------------------
#: Attributes that a report shares with the ones a person resolved, and the weight of each list.
LISTS: tuple[tuple[tuple[str, ...], float], ...] = (
    (("product", "component", "reporter_id"), 4.0),
    (("product", "component"), 3.0),
    (("reporter_id",), 2.0),
    (("component",), 1.0),
    (("product",), 0.5),
)
#: Reports from this many more people who resolved nothing dampen the shares of short lists.
DAMPING = 3.0
#: Reports whose names one task sums up, about. Each has up to a hundred.
TASK_REPORTS = 5_000


def _short_list(fitted: DataFrame, keys: tuple[str, ...], weight: float, length: int) -> DataFrame:
    """Per combination of ``keys``: the people who resolved most of its reports, with their points."""
    people = fitted.groupBy(*keys, "assignee_id").agg(F.sum(F.exp(-F.col("years_before_test"))).alias("n"))
    group = Window.partitionBy(*keys)
    points = F.lit(weight) * F.col("n") / (F.sum("n").over(group) + DAMPING)
    place = F.row_number().over(group.orderBy(F.desc("n"), "assignee_id"))
    top = people.select(*keys, "assignee_id", points.alias("points"), place.alias("place")).where(F.col("place") <= length)
    return top.groupBy(*keys).agg(F.collect_list(F.struct(F.col("assignee_id").alias("person_id"), "points")).alias("people"))


def recommend_resolvers(rows: DataFrame, settings: TriageSettings = TriageSettings()) -> DataFrame:
    """``(bug_id, part, rank, person_id)``: the likeliest resolvers of each test and open report of ``triage_rows``.

    A person's points are their shares of the recent reports with the same attributes. The most
    frequent resolvers of all and the report's own reporter are on every list, so a report has
    fewer names only if there are fewer people to name.
    """
    fitted = rows.where("part = 'fit'").select("product", "component", "reporter_id", "assignee_id", "years_before_test")
    asked = rows.where("part in ('test', 'open')").select("bug_id", "part", "product", "component", "reporter_id")
    own = fitted.agg(F.avg((F.col("reporter_id") == F.col("assignee_id")).cast("double"))).first()[0] or 0.0
    top = fitted.groupBy("assignee_id").count().orderBy(F.desc("count"), "assignee_id").limit(settings.suggestions).collect()

    def entry(person: Column, points: float) -> Column:
        return F.struct(person.cast("bigint").alias("person_id"), F.lit(points).alias("points"))

    # the least points there are keep the most frequent resolvers in their order
    always = [entry(F.lit(r["assignee_id"]), 1e-9 * (len(top) - i)) for i, r in enumerate(top)]
    lists = [F.array(entry(F.col("reporter_id"), 1e-10 + own), *always)]
    joined = asked
    # the long tables of lists come first, while the rows are short
    for i, (keys, weight) in sorted(enumerate(LISTS), key=lambda entry: "reporter_id" not in entry[1][0]):
        found = _short_list(fitted, keys, weight, settings.list_length).withColumnRenamed("people", f"_list{i}")
        joined = joined.join(found, list(keys), "left")
    none = F.expr("cast(array() as array<struct<person_id: bigint, points: double>>)")
    lists += [F.coalesce(f"_list{i}", none) for i in range(len(LISTS))]
    # a report's names are summed up and ranked where its lists are, in tasks of bounded size
    listed = joined.select("bug_id", "part", reduce(F.concat, lists).alias("people")).repartition(asked.count() // TASK_REPORTS + 1, "bug_id")
    people = listed.select("bug_id", "part", F.explode("people").alias("p")).where("p.person_id is not null")
    points = people.groupBy("bug_id", "part", "p.person_id").agg(F.sum("p.points").alias("points"))
    rank = F.row_number().over(Window.partitionBy("bug_id", "part").orderBy(F.desc("points"), "person_id"))
    return points.select("bug_id", "part", rank.alias("rank"), "person_id").where(F.col("rank") <= settings.suggestions)


# -- who gets it? ---------------------------------------------------------------------------------
#: Places of one person that are dealt out together.
PLACES = 10_000


def triage_plan(rows: DataFrame, folder: str, settings: TriageSettings = TriageSettings()) -> DataFrame:
    """``(bug_id, part, person_id)``: one person for each test and open report of ``triage_rows``.

    Within a part, nobody gets more reports than their share of the fitted ones, rounded up. Reports
    ask the people ``recommend_resolvers`` names, first choices first, who take them while
    they have room. The others fill the places left over. ``person_id`` is null if there
    are no fitted rows. Each round's result is stored in ``folder``.
    """
    asked = rows.where("part in ('test', 'open')").select("bug_id", "part")
    people = rows.where("part = 'fit'").groupBy(F.col("assignee_id").alias("person_id")).agg(F.count("*").alias("n"))
    total = people.agg(F.sum("n")).first()[0] or 1
    sizes = {"test": 0, "open": 0} | {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}
    parts = F.explode(F.array(*[F.struct(F.lit(part).alias("part"), F.lit(n).cast("bigint").alias("reports")) for part, n in sizes.items()]))
    room = people.select("*", parts.alias("p")).select("p.part", "person_id", F.expr(f"(p.reports * n + {total - 1}) div {total}").alias("room"))
    room = materialize(room, f"{folder}/room")
    choices = materialize(recommend_resolvers(rows, settings).withColumnRenamed("rank", "choice"), f"{folder}/choices")

    given = asked.select("*", F.lit(None).cast("bigint").alias("person_id")).where("false")
    for choice in range(1, settings.suggestions + 1):
        taken = given.groupBy("part", "person_id").agg(F.count("*").alias("taken"))
        free = room.join(taken, ["part", "person_id"], "left").select("part", "person_id", (F.col("room") - F.coalesce("taken", F.lit(0))).alias("free"))
        asking = choices.where(F.col("choice") == choice).select("bug_id", "part", "person_id").join(given, ["bug_id", "part"], "left_anti")
        accepted = rank_within(asking, ["part", "person_id"], "bug_id").join(free, ["part", "person_id"]).where(F.col("rank") <= F.col("free"))
        given = given.unionByName(materialize(accepted.select("bug_id", "part", "person_id"), f"{folder}/choice{choice}"))

    taken = given.groupBy("part", "person_id").agg(F.count("*").alias("taken"))
    free = room.join(taken, ["part", "person_id"], "left").withColumn("taken", F.coalesce("taken", F.lit(0))).where("room > taken")
    blocks = free.select("part", "person_id", "room", F.explode(F.sequence(F.col("taken") + 1, "room", F.lit(PLACES).cast("bigint"))).alias("first"))
    places = blocks.select("part", "person_id", F.explode(F.sequence("first", F.least(F.col("first") + PLACES - 1, "room"))).alias("place"))
    places = rank_within(places.withColumn("_at", F.struct("person_id", "place")), ["part"], "_at").select("part", "person_id", "rank")
    rest = rank_within(asked.join(given, ["bug_id", "part"], "left_anti"), ["part"], "bug_id")
    return given.unionByName(rest.join(places, ["part", "rank"], "left").select("bug_id", "part", "person_id"))
