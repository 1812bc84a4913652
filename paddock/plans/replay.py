"""Every table as it stands after a run of deliveries, computed in one pass.

``Replay`` reads the archived feeds (one Parquet dataset per feed, every
delivery tagged with ``file_date``) or a landing zone of dated folders, and
builds the processed and presentation tables that loading the deliveries one by
one, in date order, would leave.
It writes no tables (only Spark checkpoints under the checkpoint folder); the
stored, per-delivery jobs live in ``paddock.jobs``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import config, feeds
from paddock.feeds import DEFAULT_DATA_SOURCE, FeedSpec
from paddock.plans import ingest, presentation
from paddock.sources.feeds import delivery, delivery_dates, landed_dates, read_feed_table, read_landed_feed, read_landing, up_to


class Replay:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None,
        through: str | None = None,
        data_source: str = DEFAULT_DATA_SOURCE,
        landing_root: str | None = None,
        without: Iterable[str] = (),
    ):
        """``without`` names deliveries to leave out, as if they had never arrived."""
        self.spark = config.prepare(spark)
        self.source_dir = source_dir
        self.landing_root = landing_root
        self.data_source = data_source
        self.without = frozenset(without)
        self._through = through
        self._raw: dict[str, DataFrame] = {}
        self._feed_dates: dict[str, list[str]] = {}

    def raw(self, feed: str) -> DataFrame:
        """All deliveries of a feed; the scan is set up once per replay."""
        if feed not in self._raw:
            if self.landing_root is None:
                rows = read_feed_table(self.spark, self.source_dir, feeds.BY_NAME[feed])
            else:
                rows = read_landed_feed(self.spark, self.landing_root, feeds.BY_NAME[feed])
            self._raw[feed] = rows.filter(~F.col("file_date").isin(*self.without)) if self.without else rows
        return self._raw[feed]

    def _dates_of(self, specs: tuple[FeedSpec, ...]) -> list[str]:
        if self.landing_root is None:
            every = delivery_dates(self.spark, self.source_dir, specs)
        else:
            every = landed_dates(self.spark, self.landing_root, specs)
        return [d for d in every if d not in self.without and (self._through is None or d <= self._through)]

    @cached_property
    def dates(self) -> list[str]:
        """Deliveries included, in date order."""
        return self._dates_of(feeds.ALL_FEEDS)

    def feed_dates(self, feed: str) -> list[str]:
        """Included deliveries that hold rows of one feed, in date order; reads no other feed."""
        if feed not in self._feed_dates:
            self._feed_dates[feed] = self._dates_of((feeds.BY_NAME[feed],))
        return self._feed_dates[feed]

    @property
    def through(self) -> str | None:
        return self.dates[-1] if self.dates else None

    # processed zone -------------------------------------------------------

    def dimension(self, feed: str, file_date: str | None = None) -> DataFrame:
        """The processed dimension loaded from ``file_date`` (default: the last delivery).

        In an archive, a delivery without rows of the feed brings an empty
        snapshot; in a landing zone, a delivery without the feed's file brings none.
        """
        spec = feeds.BY_NAME[feed]
        if self.landing_root is None:
            return ingest.dimension_snapshot(spec, delivery(self.raw(feed), file_date or self.through), self.data_source)
        date = file_date or max(self.feed_dates(feed), default=None)
        rows = self.raw(feed).limit(0) if date is None else read_landing(self.spark, self.landing_root, date, spec)
        return ingest.dimension_snapshot(spec, rows, self.data_source)

    def dimension_rows(self, feed: str) -> DataFrame:
        """Every included delivery's snapshot of a dimension, tagged by ``file_date``."""
        spec = feeds.BY_NAME[feed]
        return ingest.dimension_history(spec, up_to(self.raw(feed), self._through), self.data_source)

    def fact(self, feed: str, bucket_width: int | None = None) -> DataFrame:
        """The processed fact table after the included deliveries (with ``race_bucket`` if a width is given)."""
        return ingest.replay_fact(feeds.BY_NAME[feed], self.raw(feed), self._through, self.data_source, bucket_width)

    def fact_rows(self, feed: str) -> DataFrame:
        """Every included delivery's loadable rows of a fact, before merging."""
        spec = feeds.BY_NAME[feed]
        rows = ingest.processed_rows(spec, up_to(self.raw(feed), self._through), self.data_source)
        return ingest.prepare_delivery_rows(spec, rows.dropDuplicates().repartition(*spec.shuffle_key))

    def quarantine(self, feed: str) -> DataFrame:
        return ingest.quarantined_rows(feeds.BY_NAME[feed], self.raw(feed), self._through, self.data_source)

    def failed_dates(self) -> list[str]:
        """Deliveries in which a feed fails to load: it holds different rows for one key.

        At most one short text per delivery comes back.
        """
        failed = []
        for spec in (s for s in feeds.FACTS if s.reject_conflicts):
            rows = ingest.processed_rows(spec, up_to(self.raw(spec.name), self._through), self.data_source)
            loadable, _ = ingest.split_null_keys(spec, rows)
            failed.append(ingest.conflicting_dates(spec, loadable))
        return sorted(r.file_date for r in reduce(DataFrame.union, failed).distinct().collect())

    # presentation zone ----------------------------------------------------

    def race_result_rows(self) -> DataFrame:
        """Every included delivery's joined race_results rows, before merging."""
        return presentation.race_result_rows(
            self.fact_rows("results"),
            self.dimension_rows("races"),
            self.dimension_rows("circuits"),
            self.dimension_rows("drivers"),
            self.dimension_rows("constructors"),
        )

    def race_results(self) -> DataFrame:
        return presentation.race_results_replay(self.race_result_rows())

    def driver_standings(self) -> DataFrame:
        return presentation.standings_replay(self.race_result_rows(), presentation.DRIVER_GROUP)

    def constructor_standings(self) -> DataFrame:
        return presentation.standings_replay(self.race_result_rows(), presentation.TEAM_GROUP)

    def scored_rows(self) -> DataFrame:
        return presentation.scored_rows(
            self.fact_rows("results"),
            self.dimension_rows("races"),
            self.dimension_rows("drivers"),
            self.dimension_rows("constructors"),
        )

    def calculated_race_results(self, retract: bool = False) -> DataFrame:
        results = self.fact_rows("results") if retract else None
        return presentation.scored_replay(self.scored_rows(), results)
