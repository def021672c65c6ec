"""Jobs over the point feeds: ingest, online clustering, refinement, reports.

Every job takes the Spark session and the folder holding the input tables
(``point_lines``, ``feeds``, ``start_centres``) and returns a DataFrame.
Jobs that are products in their own right (ingest, clustering) also write
their tables when given output folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions import vectors as V
from centroidal.operators.lloyd import lloyd_kmeans, refine_lists
from centroidal.operators.neighbours import nearest_centre
from centroidal.operators.online import (OPENED, SEED_EXTRA, OnlineRun,
                                         direct_phase_length_col, initial_cost,
                                         online_kmeans)
from centroidal.operators.partitioning import gathered
from centroidal.operators.ranking import SNAPSHOT_SIZE, top_centres
from centroidal.session import scratch_dir
from centroidal.sources import points as P
from centroidal.sources.start_centres import current_start_centres
from centroidal.sources.tables import table

DEFAULT_K = 30
DEFAULT_SNAPSHOT_MS = 1000


def feed_phase_lengths(feeds: DataFrame, k: int | None = None) -> DataFrame:
    """``feed_id, k_used``: the direct rule's ``max(k, 16)``, k from the feed or 30."""
    k_col = F.lit(k) if k is not None else F.col("k")
    return feeds.select("feed_id", direct_phase_length_col(k_col).alias("k_used"))


def feed_cluster_counts(feeds: DataFrame) -> DataFrame:
    """``feed_id, k``: the number of final clusters, the feed's k or 30."""
    return feeds.select("feed_id", F.coalesce("k", F.lit(DEFAULT_K)).cast("int").alias("k"))


def valid_feed_points(point_lines: DataFrame) -> DataFrame:
    """``feed_id, seq, features`` of valid distinct lines, ``seq = line_id``."""
    return P.valid_points(point_lines).select(
        "feed_id", F.col("line_id").alias("seq"), "features")


@dataclass
class FeedClustering:
    """The online clustering of every feed."""

    run: OnlineRun
    points: DataFrame

    @property
    def assignments(self) -> DataFrame:
        return self.run.assignments.select(
            "feed_id", F.col("seq").alias("line_id"), "centre_id", "role", "d2")

    @property
    def centres(self) -> DataFrame:
        return self.run.model.centres.select(
            "feed_id", "centre_id", F.col("opened_seq").alias("opened_line_id"),
            "centre", "weight")

    @property
    def state(self) -> DataFrame:
        return self.run.model.state.select(
            "feed_id", "k_used", "lines", F.col("n_centres").alias("centres"),
            F.when(F.col("n_centres") >= F.col("k_used") + SEED_EXTRA, F.col("f")).alias("f"),
            "q")


def cluster_feeds(point_lines: DataFrame, feeds: DataFrame, *, k: int | None = None,
                  out_dir: str | None = None, quarantine_dir: str | None = None,
                  snapshot_dir: str | None = None,
                  snapshot_period_ms: int | None = None) -> FeedClustering:
    """Cluster each feed online in one pass with the direct rule.

    Copies of a line count once; malformed lines are set aside (written to
    ``quarantine_dir`` with their path and line number when given).  With
    ``out_dir`` the job writes ``assignments`` partitioned by feed,
    ``centres`` (opening line, vector, weight) and ``state`` (f, q, lines).
    With ``snapshot_dir`` it writes each feed's heaviest centres at the end
    of the run; ``snapshot_period_ms`` is recorded with them (the streaming
    job publishes at that interval).
    """
    typed = P.typed_lines(point_lines)
    if quarantine_dir:
        P.quarantined_columns(typed).write.mode("overwrite").parquet(quarantine_dir)
    points = (typed.filter(F.col("features").isNotNull())
              .select("feed_id", F.col("line_id").alias("seq"), "features"))
    run = online_kmeans(points, ["feed_id"], feed_phase_lengths(feeds, k))
    result = FeedClustering(run, run.points)
    if out_dir:
        (gathered(result.assignments, "feed_id").write.mode("overwrite").partitionBy("feed_id")
         .parquet(f"{out_dir}/assignments"))
        result.centres.write.mode("overwrite").parquet(f"{out_dir}/centres")
        result.state.write.mode("overwrite").parquet(f"{out_dir}/state")
    if snapshot_dir:
        period = (feeds.select("feed_id", F.coalesce(
            "snapshot_ms", F.lit(snapshot_period_ms or DEFAULT_SNAPSHOT_MS)).alias("snapshot_ms")))
        (top_centres(result.centres, ["feed_id"]).join(period, "feed_id", "left")
         .withColumn("taken_at", F.current_timestamp())
         .write.mode("overwrite").parquet(snapshot_dir))
    return result


def _inputs(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, "point_lines"), table(spark, data_dir, "feeds")


def _clustering(spark: SparkSession, data_dir: str) -> FeedClustering:
    lines, feeds = _inputs(spark, data_dir)
    return cluster_feeds(lines, feeds)


# ---- ingest and validation -------------------------------------------------

def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct point line with its parsed vector and a validity flag."""
    return P.read_points(table(spark, data_dir, "point_lines"))


def ingest_point_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid lines as typed points by feed and malformed lines aside."""
    out = out_dir or scratch_dir(spark, "ingest")
    points, _ = P.ingest_point_lines(table(spark, data_dir, "point_lines"),
                                     f"{out}/points", f"{out}/quarantine")
    return points


def quarantine_point_lines(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Malformed lines with their feed, path and line number."""
    out = out_dir or scratch_dir(spark, "ingest")
    _, quarantine = P.ingest_point_lines(table(spark, data_dir, "point_lines"),
                                         f"{out}/points", f"{out}/quarantine")
    return quarantine


def feed_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, feeds = _inputs(spark, data_dir)
    return P.feed_ingest_report(lines, feeds)


# ---- online clustering -----------------------------------------------------

def cluster_feed_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every valid line with its online centre: seed, opened or assigned.

    Writes the ``assignments`` by feed, ``centres``, ``state`` (``f``, ``q``), heaviest centres (``snapshots``) and
    malformed lines (``quarantine``) to ``out_dir``, or to a new folder beside the checkpoints.
    """
    out = out_dir or scratch_dir(spark, "feed-clusters")
    return cluster_feeds(*_inputs(spark, data_dir), out_dir=out, quarantine_dir=f"{out}/quarantine",
                         snapshot_dir=f"{out}/snapshots").assignments


def centre_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every centre of every feed with its opening line, vector and weight."""
    return _clustering(spark, data_dir).centres


def feed_top_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's 50 heaviest centres, lightest first."""
    return top_centres(_clustering(spark, data_dir).centres, ["feed_id"], SNAPSHOT_SIZE)


def online_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final lines seen, centres, f and q of each feed's model."""
    return _clustering(spark, data_dir).state


def online_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of ``d2`` of assigned lines per feed; seeds and openers add 0."""
    a = _clustering(spark, data_dir).assignments
    return a.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("role") == "assigned", F.col("d2"))),
                   F.lit(0.0)).alias("cost"))


def centre_counts_openers_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre counts as the point-count gauge keeps them.

    A centre's opening point is counted when it opens and again when it is
    labelled, so an opened centre counts 2 plus its assigned lines and a
    seed 1 plus its assigned lines.
    """
    a = _clustering(spark, data_dir).assignments
    return a.groupBy("feed_id", "centre_id").agg(
        F.sum(F.when(F.col("role") == OPENED, 2).otherwise(1)).cast("bigint").alias("count"))


def nearest_online_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line scored against all centres of its feed's final model."""
    c = _clustering(spark, data_dir)
    pts = c.points.select("feed_id", F.col("seq").alias("line_id"), "features")
    return (nearest_centre(pts, c.centres, ["feed_id"])
            .select("line_id", "feed_id", F.col("nearest_id").alias("centre_id"), "d2"))


def format_results_text(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """``(centre_id,[x, y])`` text per valid line, one text folder per feed."""
    c = _clustering(spark, data_dir)
    pts = c.points.select("feed_id", F.col("seq").alias("line_id"), "features")
    text = (c.assignments.join(pts, ["feed_id", "line_id"])
            .select("feed_id", "line_id",
                    F.concat(F.lit("("), F.col("centre_id").cast("string"), F.lit(","),
                             V.format_vector("features"), F.lit(")")).alias("text"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    out = out_dir or scratch_dir(spark, "results-text")
    gathered(text.select("feed_id", F.col("text").alias("value")), "feed_id").write.mode("overwrite") \
        .partitionBy("feed_id").text(out)
    return text


def seed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``k' + 10`` valid lines of each feed, numbered as centres."""
    from pyspark.sql import Window
    lines, feeds = _inputs(spark, data_dir)
    pts = valid_feed_points(lines)
    ks = feed_phase_lengths(feeds)
    max_seeds = ks.agg(F.max("k_used")).first()[0]
    limit = max(max_seeds or DEFAULT_K, DEFAULT_K) + SEED_EXTRA
    w = Window.partitionBy("feed_id").orderBy("seq")
    return (pts.withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") <= F.lit(limit))
            .join(ks, "feed_id", "left")
            .filter(F.col("rn") <= F.coalesce("k_used", F.lit(DEFAULT_K)) + SEED_EXTRA)
            .select("feed_id", F.col("rn").cast("bigint").alias("centre_id"),
                    F.col("seq").alias("line_id"), F.col("features").alias("centre")))


def feed_initial_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's initial opening cost, null below ``k' + 10`` seeds."""
    folder = scratch_dir(spark, "seeds")  # read several times, and few; the lines are parsed once
    seed_centres(spark, data_dir).write.parquet(folder)
    seeds = spark.read.parquet(folder)
    _, feeds = _inputs(spark, data_dir)
    ks = feed_phase_lengths(feeds)
    counts = (seeds.groupBy("feed_id").agg(F.count(F.lit(1)).cast("int").alias("seeds"))
              .join(ks, "feed_id", "left")
              .withColumn("k_used", F.coalesce("k_used", F.lit(DEFAULT_K))))
    full = counts.filter(F.col("seeds") == F.col("k_used") + SEED_EXTRA).select("feed_id")
    f = initial_cost(seeds.join(full, "feed_id", "left_semi"), ["feed_id"])
    return counts.join(f, "feed_id", "left").select("feed_id", "seeds",
                                                    F.col("f_init").alias("f"))


# ---- refinement ------------------------------------------------------------

def _final_centres(c: FeedClustering, feeds: DataFrame) -> DataFrame:
    heaviest = top_centres(c.centres, ["feed_id"], SNAPSHOT_SIZE)
    lists = heaviest.groupBy("feed_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "centre"))).alias("kept"))
    ks = feed_cluster_counts(feeds)
    refined = (lists.join(ks, "feed_id", "left")
               .withColumn("k", F.coalesce("k", F.lit(DEFAULT_K)))
               .select("feed_id", refine_lists(F.transform("kept", lambda s: s["centre"]),
                                               F.col("k")).alias("final")))
    return (refined.filter(F.col("final").isNotNull())
            .select("feed_id", F.posexplode("final").alias("i", "centre"))
            .select("feed_id", (F.col("i") + 1).cast("int").alias("centre_no"), "centre"))


def cluster_and_refine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Online summary, its 50 heaviest centres, then Lloyd's k final centres.

    The job writes the online assignments and centres (``online``), the heaviest
    centres (``top``), the ``final`` centres and the final label of every line (``labels``) to
    ``out_dir``, or to a new folder beside the checkpoints.
    """
    out = out_dir or scratch_dir(spark, "refined-feeds")
    lines, feeds = _inputs(spark, data_dir)
    c = cluster_feeds(lines, feeds, out_dir=f"{out}/online")
    top_centres(c.centres, ["feed_id"]).write.mode("overwrite").parquet(f"{out}/top")
    _final_centres(c, feeds).write.mode("overwrite").parquet(f"{out}/final")
    final = spark.read.parquet(f"{out}/final")
    _label_final(c, final).write.mode("overwrite").parquet(f"{out}/labels")
    return final


def _label_final(c: FeedClustering, final: DataFrame) -> DataFrame:
    pts = c.points.select("feed_id", F.col("seq").alias("line_id"), "features")
    return (nearest_centre(pts, final, ["feed_id"], id_col="centre_no")
            .select("line_id", "feed_id", F.col("nearest_id").cast("int").alias("centre_no"),
                    "d2"))


def label_final_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line labelled with the nearest final centre of its feed."""
    lines, feeds = _inputs(spark, data_dir)
    c = cluster_feeds(lines, feeds)
    return _label_final(c, _final_centres(c, feeds))


def refined_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and total squared distance to the final centres, per feed."""
    return label_final_clusters(spark, data_dir).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("d2").alias("cost"))


def two_stage_cluster_feed_files(spark: SparkSession, data_dir: str, target: int | None = None) -> DataFrame:
    """Two-stage online clustering of every feed's valid lines.

    The phase length follows from each feed's k as the two-stage target
    (``(max(k, 16) - 11) // 5``, k = 30 when unset) unless ``target`` is given.
    """
    from centroidal.operators.two_stage import two_stage_kmeans
    lines, feeds = _inputs(spark, data_dir)
    if target is None:
        ks = feeds.select("feed_id", ((F.greatest(F.coalesce("k", F.lit(DEFAULT_K)), F.lit(16))
                                       - 11) / 5).cast("int").alias("k_used"))
    else:
        from centroidal.operators.online import two_stage_phase_length
        ks = feeds.select("feed_id", F.lit(two_stage_phase_length(target)).alias("k_used"))
    run = two_stage_kmeans(valid_feed_points(lines), keys=["feed_id"], k=ks)
    return run.assignments.select("feed_id", F.col("seq").alias("line_id"), "centre_id",
                                  "role", "d2", "stage")


def lloyd_by_feed(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Lloyd's k-means on all valid lines of each feed, from prefix positions.

    Feeds with fewer than ``k - 1`` valid lines give no rows; they are
    written to ``report_dir``, or to a new folder beside the checkpoints.
    """
    lines, feeds = _inputs(spark, data_dir)
    result = lloyd_kmeans(valid_feed_points(lines), ["feed_id"], feed_cluster_counts(feeds))
    result.too_few.write.mode("overwrite").parquet(report_dir or scratch_dir(spark, "short-feeds"))
    return result.centres.select("feed_id", "centre_no", "centre", "size")


# ---- starting centres ------------------------------------------------------

def _start_inputs(spark: SparkSession, data_dir: str):
    lines = table(spark, data_dir, "point_lines")
    current = current_start_centres(table(spark, data_dir, "start_centres"))
    pts = P.valid_points(lines)
    return pts, current


def start_centres_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current caller-supplied centres per feed."""
    return current_start_centres(table(spark, data_dir, "start_centres"))


def nearest_start_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest current starting centre of every valid line."""
    pts, current = _start_inputs(spark, data_dir)
    return (nearest_centre(pts, current, ["feed_id"], id_col="centre_no")
            .select("line_id", "feed_id", F.col("nearest_id").cast("int").alias("centre_no"),
                    "d2"))


def _with_centre_one(spark, data_dir):
    pts, current = _start_inputs(spark, data_dir)
    one = current.filter(F.col("centre_no") == 1).select("feed_id", F.col("centre").alias("c1"))
    return pts.join(one, "feed_id")


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_centre_one(spark, data_dir).select(
        "line_id", V.add("features", "c1").alias("result"))


def vector_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_centre_one(spark, data_dir).select(
        "line_id", V.subtract("features", "c1").alias("result"))


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_centre_one(spark, data_dir).select(
        "line_id", V.distance("features", "c1").alias("distance"))


def vector_scale(spark: SparkSession, data_dir: str, factor: float = 0.5) -> DataFrame:
    return P.valid_points(table(spark, data_dir, "point_lines")).select(
        "line_id", V.scale("features", factor).alias("result"))


def vector_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.valid_points(table(spark, data_dir, "point_lines")).select(
        "line_id", V.dims("features").alias("dims"),
        V.coordinate("features", 0).alias("first"), V.last_coordinate("features").alias("last"))


def _one_update(spark, data_dir, rounds: int):
    pts, current = _start_inputs(spark, data_dir)
    points = pts.select("feed_id", F.col("line_id").alias("seq"), "features")
    result = lloyd_kmeans(points, ["feed_id"], init=current.select("feed_id", "centre_no", "centre"),
                          max_iter=rounds)
    # Centres of feeds with no valid line keep their value with size 0.
    moved = result.centres.select("feed_id", "centre_no", F.col("centre").alias("new"), "size")
    centres = (current.select("feed_id", "centre_no", "centre")
               .join(moved, ["feed_id", "centre_no"], "left")
               .select("feed_id", "centre_no", F.coalesce("new", "centre").alias("centre"),
                       F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                       F.col("centre").alias("old")))
    return centres


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd update of each feed's current starting centres."""
    return _one_update(spark, data_dir, 1).select("feed_id", "centre_no", "centre", "size")


def centre_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total distance each feed's starting centres move in one Lloyd update."""
    c = _one_update(spark, data_dir, 1)
    return c.groupBy("feed_id").agg(F.coalesce(F.sum(F.when(
        F.col("size") > 0, V.distance("centre", "old"))), F.lit(0.0)).alias("shift"))


def refine_feeds_from_start_centres(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Lloyd's k-means per feed for 100 rounds from the current starting centres.

    Writes the refined centres by feed to ``out_dir``, or to a new folder beside the checkpoints.
    """
    c = _one_update(spark, data_dir, 100).select("feed_id", "centre_no", "centre", "size")
    gathered(c, "feed_id").write.mode("overwrite").partitionBy("feed_id").parquet(out_dir or scratch_dir(spark, "refined-starts"))
    return c


# DuckDB statements of the same results, over views named like the tables.
_PARSED_LINES = r"""
    with distinct_lines as (
        select line_id, any_value(feed_id) as feed_id, any_value(path) as path,
               any_value(line_no) as line_no, any_value(arrived_at) as arrived_at,
               any_value(emitted_at) as emitted_at, any_value(line) as line
        from point_lines group by line_id),
    split as (
        select *, regexp_replace(line, ',+$', '') as stripped
        from distinct_lines),
    fields as (
        select *, list_transform(string_split(stripped, ','),
                                 lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
                  as fs
        from split)
    select line_id, feed_id, path, line_no, arrived_at, emitted_at, line,
           case when stripped <> ''
                 and list_bool_and(list_transform(fs, lambda x: regexp_full_match(
                         x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
                 and list_bool_and(list_transform(fs, lambda x: isfinite(try_cast(x as double))))
                then list_transform(fs, lambda x: x::double) end as features
    from fields
"""

READ_POINTS_SQL = f"""
    select line_id, feed_id, features, features is not null as valid from ({_PARSED_LINES})
"""

VECTOR_SCALE_SQL = f"""
    select line_id, list_transform(features, lambda x: 0.5 * x) as result
    from ({_PARSED_LINES}) where features is not null
"""

VECTOR_ACCESS_SQL = f"""
    select line_id, len(features)::integer as dims, features[1] as first,
           features[len(features)] as last
    from ({_PARSED_LINES}) where features is not null
"""

QUARANTINE_SQL = f"""
    select line_id, feed_id, path, line_no, line from ({_PARSED_LINES}) where features is null
"""

FEED_INGEST_REPORT_SQL = f"""
    with parsed as ({_PARSED_LINES}),
    per_line as (
        select p.feed_id, count(*) as lines,
               count(*) filter (where features is null) as malformed,
               count(*) filter (where features is not null) as valid,
               count(*) filter (where features is not null and f.dims is not null
                                and len(features) <> f.dims) as off_dims
        from parsed p left join feeds f on f.feed_id = p.feed_id
        group by p.feed_id),
    per_feed as (select feed_id, count(*) as rows from point_lines group by feed_id)
    select r.feed_id, r.rows::bigint as rows, l.lines::bigint as lines,
           (r.rows - l.lines)::bigint as copies, l.malformed::bigint as malformed,
           l.valid::bigint as valid, l.off_dims::bigint as off_dims
    from per_feed r join per_line l using (feed_id)
"""

CURRENT_START_CENTRES_SQL = """
    select feed_id, centre_no::integer as centre_no, centre, supplied_at, start_id
    from (select *, row_number() over (partition by feed_id, centre_no
                                       order by supplied_at desc, start_id desc) as rn
          from start_centres)
    where rn = 1 and centre is not null
"""
