"""Stored tables and the per-delivery jobs that keep them current.

A ``Warehouse`` is a root folder with three zones::

    <root>/processed/<feed>          eight processed feeds
    <root>/presentation/<table>      race_results, standings, scored results
    <root>/quarantine/<feed>         fact rows set aside for a NULL key part

Facts are stored split by race (``race_bucket``), race_results and the
standings by season, the scored results by race bucket.  Each job reads one
delivery, merges it into the partitions it touches and leaves the others'
files alone.  Deliveries come from an archive of feed tables (``source_dir``)
or a landing zone of dated folders (``landing_root``).
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from paddock import config, feeds
from paddock.feeds import DEFAULT_DATA_SOURCE, RACE_BUCKET_WIDTH, FeedSpec
from paddock.functions.columns import race_bucket
from paddock.operators import changes
from paddock.plans import ingest, presentation
from paddock.sinks import parquet_tables as tables
from paddock.sources.feeds import delivery, read_feed_table, read_landing


#: Index beside race_results: the (race, season) pairs its rows live in.
RACE_SEASONS = "race_results_seasons"


class FeedMissing(LookupError):
    """A delivery exists but one of its feeds is absent."""


class IngestionFailed(RuntimeError):
    """One or more feeds of a delivery failed to load."""


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source_dir: str | None = None,
        landing_root: str | None = None,
        data_source: str = DEFAULT_DATA_SOURCE,
        bucket_width: int = RACE_BUCKET_WIDTH,
        owner: str | None = None,
    ):
        """``owner`` names a run that may be resumed: it takes over a lock it left behind."""
        if (source_dir is None) == (landing_root is None):
            raise ValueError("give exactly one of source_dir and landing_root")
        self.spark = config.prepare(spark)
        self.root = tables.current_generation(self.spark, root)
        self.owner = owner
        self.source_dir = source_dir
        self.landing_root = landing_root
        self.data_source = data_source
        self.bucket_width = bucket_width
        self._feed_tables: dict[str, DataFrame] = {}
        self._arrived: dict[str, bool] = {}
        self._result_buckets: dict[str, list[int]] = {}

    # locations -------------------------------------------------------------

    def path(self, zone: str, table: str) -> str:
        return os.path.join(self.root, zone, table)

    @property
    def staging(self) -> str:
        return os.path.join(self.root, "_staging")

    def exists(self, zone: str, table: str) -> bool:
        return tables.exists(self.spark, self.path(zone, table))

    def read(self, zone: str, table: str) -> DataFrame:
        df = tables.read(self.spark, self.path(zone, table))
        return df.drop("race_bucket")

    def row_count(self, zone: str, table: str) -> int:
        return self.read(zone, table).count() if self.exists(zone, table) else 0

    # deliveries ------------------------------------------------------------

    def feed_table(self, spec: FeedSpec) -> DataFrame:
        """The archived feed (every delivery); the plan is built once and reused."""
        if spec.name not in self._feed_tables:
            self._feed_tables[spec.name] = read_feed_table(self.spark, self.source_dir, spec)
        return self._feed_tables[spec.name]

    def raw_delivery(self, spec: FeedSpec, file_date: str) -> DataFrame:
        if self.source_dir is not None:
            return delivery(self.feed_table(spec), file_date)
        folder = os.path.join(self.landing_root, file_date, spec.file_name)
        if not tables.exists(self.spark, folder):
            raise FeedMissing(f"delivery {file_date} has no {spec.name} feed")
        return read_landing(self.spark, self.landing_root, file_date, spec)

    def known_deliveries(self, dates: list[str]) -> None:
        """Record deliveries already known to exist (listed from the archive), skipping their check."""
        self._arrived.update({d: True for d in dates})

    def delivery_exists(self, file_date: str) -> bool:
        """Whether delivery ``file_date`` arrived: its folder, or any archived row of it."""
        if file_date not in self._arrived:
            if self.landing_root is not None:
                found = tables.exists(self.spark, os.path.join(self.landing_root, file_date))
            else:
                dates = [delivery(self.feed_table(spec).select("file_date"), file_date) for spec in feeds.ALL_FEEDS]
                union = dates[0]
                for frame in dates[1:]:
                    union = union.unionByName(frame)
                found = bool(union.limit(1).count())
            self._arrived[file_date] = found
        return self._arrived[file_date]

    # ingestion -------------------------------------------------------------

    def ingest_dimension(self, spec: FeedSpec, file_date: str) -> None:
        """Replace a processed dimension with delivery ``file_date``'s snapshot."""
        rows = ingest.dimension_snapshot(spec, self.raw_delivery(spec, file_date), self.data_source)
        # The snapshot is computed from the delivery alone, so it is written straight over the table.
        tables.write(rows, self.path("processed", spec.name))

    def _fact_rows(self, spec: FeedSpec, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = ingest.processed_rows(spec, raw, self.data_source)
        loadable, rejected = ingest.split_null_keys(spec, rows)
        return ingest.keep_lowest_id(spec, loadable.dropDuplicates()), rejected

    def ingest_fact(self, spec: FeedSpec, file_date: str, raw: DataFrame | None = None) -> None:
        """Upsert delivery ``file_date`` of a fact into its processed table.

        ``raw`` gives the delivery's raw rows (default: read from the source).
        A key that a later delivery has carried keeps that row, so deliveries
        may be replayed in any order.
        Rows with a NULL key part go to the quarantine table; a delivery with
        two different rows for one key raises and changes nothing.  The
        delivery's loadable rows are kept for the check and the merge, so the
        delivery is read once.
        """
        raw = raw if raw is not None else self.raw_delivery(spec, file_date)
        loadable, rejected = self._fact_rows(spec, raw)
        loadable = loadable.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if spec.reject_conflicts and ingest.conflicting_deliveries(spec, loadable).limit(1).count():
                raise ingest.DeliveryRejected(f"{spec.name} delivery {file_date} holds different rows for one key")
            source = ingest.with_load_time(loadable).withColumn("race_bucket", race_bucket(F.col("race_id"), self.bucket_width))
            if spec.quarantine_null_keys:
                self.quarantine(spec, ingest.with_load_time(rejected, "quarantined_at"))
            tables.merge_partitions(
                self.spark,
                self.path("processed", spec.name),
                source,
                "race_bucket",
                lambda target, src: changes.upsert_latest(target, src, spec.merge_key, "file_date"),
                self.staging,
            )
        finally:
            loadable.unpersist()

    def quarantine(self, spec: FeedSpec, rows: DataFrame) -> None:
        """Store rows with a NULL key part by delivery, replacing earlier ones of the same deliveries."""
        tables.write_partitions(rows, self.path("quarantine", spec.name), "file_date")

    def ingest_delivery(self, file_date: str) -> bool:
        """Load all eight feeds of a delivery; False (nothing written) when it is missing.

        The feeds load independently; a feed that fails leaves its table as it
        was, the others still load, and the failure is raised afterwards.
        """
        if not self.delivery_exists(file_date):
            return False
        def load(spec: FeedSpec) -> str | None:
            try:
                if spec.kind == "dimension":
                    self.ingest_dimension(spec, file_date)
                else:
                    self.ingest_fact(spec, file_date)
            except (ingest.DeliveryRejected, FeedMissing) as exc:
                return f"{spec.name}: {exc}"
            return None

        # The eight loads are independent Spark jobs; they run side by side.
        with ThreadPoolExecutor(max_workers=len(feeds.ALL_FEEDS)) as pool:
            failures = [f for f in pool.map(load, feeds.ALL_FEEDS) if f]
        if failures:
            raise IngestionFailed(f"delivery {file_date}: " + "; ".join(failures))
        return True

    # presentation ------------------------------------------------------------

    def _processed_delivery_results(self, file_date: str) -> DataFrame:
        """The stored results that delivery ``file_date`` brought, read from the buckets of its races only."""
        if file_date not in self._result_buckets:
            races = self.raw_delivery(feeds.RESULTS, file_date).select(race_bucket(F.col("raceId"), self.bucket_width).alias("b"))
            # bounded by the number of buckets, which are folders
            self._result_buckets[file_date] = [row.b for row in races.distinct().collect() if row.b is not None]
        results = tables.read(self.spark, self.path("processed", "results"))
        mine = F.col("race_bucket").isin(*self._result_buckets[file_date]) & (F.col("file_date") == file_date)
        return ingest.keep_lowest_id(feeds.RESULTS, results.filter(mine).drop("race_bucket"))

    def transform_race_results(self, file_date: str) -> list[int]:
        """Merge delivery ``file_date``'s joined results into race_results; returns their seasons."""
        return self.merge_race_results(self._joined_results(file_date))

    def _joined_results(self, file_date: str) -> DataFrame:
        return presentation.race_result_rows(
            self._processed_delivery_results(file_date),
            self.read("processed", "races"),
            self.read("processed", "circuits"),
            self.read("processed", "drivers"),
            self.read("processed", "constructors"),
        )

    def merge_race_results(self, rows: DataFrame) -> list[int]:
        """Upsert race_results rows by race and driver; returns the seasons they lie in.

        race_results is split by season, which is not part of its key, so the
        seasons already holding the incoming races are rewritten too.  They
        come from a small index of (race, season) pairs kept beside the table
        (one row per race and season, never the result rows themselves).
        """
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seasons = [row.race_year for row in rows.select("race_year").distinct().collect()]
            self._merge_race_results(rows, seasons)
            self._index_seasons(rows)
        finally:
            rows.unpersist()
        return sorted(season for season in seasons if season is not None)

    def _merge_race_results(self, rows: DataFrame, seasons: list[int | None]) -> None:
        index_path = self.path("presentation", RACE_SEASONS)
        indexed = tables.exists(self.spark, index_path)
        holding = None
        if indexed:
            index = tables.read(self.spark, index_path)
            holding = index.join(rows.select("race_id").distinct(), "race_id", "left_semi").select("race_year")
        tables.merge_partitions(
            self.spark,
            self.path("presentation", "race_results"),
            rows,
            "race_year",
            lambda target, src: changes.upsert_all(target, src, presentation.RACE_RESULTS_KEY, check=False),
            self.staging,
            locate_keys=None if indexed else presentation.RACE_RESULTS_KEY,
            also_touch=holding,
            may_empty=True,
            touched=seasons,
        )

    def _index_seasons(self, rows: DataFrame) -> None:
        """Add the (race, season) pairs of new race_results rows to the index.

        Pairs are only added, so the index may name a season a race has left;
        that season is then rewritten unchanged, which is harmless.
        """
        index_path = self.path("presentation", RACE_SEASONS)
        fresh = rows.select("race_id", "race_year").distinct()
        if tables.exists(self.spark, index_path):
            fresh = tables.read(self.spark, index_path).unionByName(fresh).distinct()
            tables.rewrite(self.spark, fresh, index_path, self.staging)
        else:
            tables.write(fresh, index_path)

    def transform_standings(self, table: str, group: list[str], seasons: list[int]) -> None:
        """Recompute ``seasons`` from all their race_results rows and merge them; other seasons are not read."""
        race_results = self.read("presentation", "race_results")
        affected = race_results.filter(F.col("race_year").isin(*seasons))
        fresh = presentation.standings_of(affected, group).withColumn("wins", F.col("wins").cast("long"))
        tables.merge_partitions(
            self.spark,
            self.path("presentation", table),
            fresh,
            "race_year",
            lambda target, src: changes.upsert_null_safe(target, src, ["race_year", *group]),
            self.staging,
            touched=seasons,
        )

    def transform_scored(self, file_date: str, retract: bool = False) -> None:
        """Merge delivery ``file_date``'s scored top-ten finishes into calculated_race_results."""
        results = self._processed_delivery_results(file_date)
        scored = presentation.scored_rows(
            results,
            self.read("processed", "races"),
            self.read("processed", "drivers"),
            self.read("processed", "constructors"),
        ).drop("file_date")
        now = F.current_timestamp()
        source = scored.withColumn("race_bucket", race_bucket(F.col("race_id"), self.bucket_width))
        path = self.path("presentation", "calculated_race_results")
        dropped = results.filter(F.col("position").isNull() | (F.col("position") > 10)).select(*presentation.SCORED_KEY)

        def merge(target: DataFrame, src: DataFrame) -> DataFrame:
            merged = changes.upsert_columns(
                target,
                src,
                presentation.SCORED_KEY,
                on_match={"position": F.col("position"), "points": F.col("points"), "calculated_points": F.col("calculated_points"), "updated_date": now},
                on_insert={
                    "race_year": F.col("race_year"), "team_name": F.col("team_name"), "driver_name": F.col("driver_name"),
                    "position": F.col("position"), "points": F.col("points"), "calculated_points": F.col("calculated_points"),
                    "created_date": now, "race_bucket": F.col("race_bucket"),
                },
                check=False,
            )
            if retract:
                merged = merged.join(dropped, presentation.SCORED_KEY, "left_anti")
            return merged

        if not tables.exists(self.spark, path):
            first = source.select(
                "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points",
                now.alias("created_date"), F.lit(None).cast("timestamp").alias("updated_date"), "race_bucket",
            )
            tables.write(first, path, ["race_bucket"])
            return
        also = None
        if retract:
            also = dropped.select(race_bucket(F.col("race_id"), self.bucket_width).alias("race_bucket"))
        tables.merge_partitions(self.spark, path, source, "race_bucket", merge, self.staging, also_touch=also, may_empty=retract)

    def transform_delivery(self, file_date: str, retract: bool = False) -> bool:
        """Refresh the four presentation tables for a delivery; False when it is missing."""
        if not self.delivery_exists(file_date):
            return False
        seasons = self.transform_race_results(file_date)
        # Both standings read race_results; scoring reads only processed tables.  They run side by side.
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [
                pool.submit(self.transform_standings, "driver_standings", presentation.DRIVER_GROUP, seasons),
                pool.submit(self.transform_standings, "constructor_standings", presentation.TEAM_GROUP, seasons),
                pool.submit(self.transform_scored, file_date, retract),
            ]
            for job in jobs:
                job.result()
        return True

    def process_batch(self, file_date: str) -> bool:
        """Ingest all eight feeds of a delivery, then refresh the presentation tables.

        A failed ingestion raises before any presentation table changes.  One
        writer at a time: a second run on the same warehouse fails while the
        first holds the lock.
        """
        with tables.exclusive(self.spark, os.path.join(self.root, "_writer.lock"), self.owner):
            if not self.ingest_delivery(file_date):
                return False
            return self.transform_delivery(file_date)

    # reports -------------------------------------------------------------------

    def counts(self, zone_tables: list[tuple[str, str]]) -> DataFrame:
        with ThreadPoolExecutor(max_workers=len(zone_tables)) as pool:
            numbers = list(pool.map(lambda zt: self.row_count(*zt), zone_tables))
        rows = [(table, n) for (_, table), n in zip(zone_tables, numbers)]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def processed_counts(self) -> DataFrame:
        return self.counts([("processed", s.name) for s in feeds.ALL_FEEDS])

    def presentation_counts(self) -> DataFrame:
        return self.counts([("presentation", t) for t in feeds.PRESENTATION_TABLES])

    def all_counts(self) -> DataFrame:
        return self.counts([("processed", s.name) for s in feeds.ALL_FEEDS] + [("presentation", t) for t in feeds.PRESENTATION_TABLES])
