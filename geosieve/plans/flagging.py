"""Flag every gated location report, and derive the clean track, for all devices in one job.

Plan shape (see :mod:`geosieve.operators.minutes` for why the rules run per device-minute):

1. read and gate the reports, normalise them (narrow, pushed into the Parquet scan);
2. collapse identical reports into weighted rows (partial aggregation before the shuffle);
3. summarise device-minutes and run the per-device timeline on the summary;
4. join the minute results back to the weighted rows on (id, datetime), mark stacked cells
   with a size-checked broadcast of the cell list, and set each report's flags;
5. re-expand weighted rows where a row-level output is asked for.

Aggregating reports use the weighted rows directly and never re-expand them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geosieve import schemas
from geosieve.config import FLAGS, GATE, FlagConfig, GateConfig
from geosieve.operators.broadcast import broadcast_if_small
from geosieve.operators.copies import collapse_copies, expand_copies, spread_copies
from geosieve.operators.gate import normalize_pings, select_devices
from geosieve.operators.minutes import (
    INGEST_ORDER,
    MINUTE_KEY,
    MINUTE_ORDER,
    deal_by_device,
    device_timeline,
    minute_key,
    minute_summary,
    nulls_last_struct,
    region_key,
)

FLAGS_OUT = list(schemas.FLAG_COLUMNS)
FLAGGED_OUT = [f.name for f in schemas.FLAGGED.fields]
CLEAN_OUT = [f.name for f in schemas.CLEAN.fields]


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _all_zero(cols: Iterable[str]) -> Column:
    test = None
    for c in cols:
        t = ~F.col(c).eqNullSafe(F.lit(1))
        test = t if test is None else test & t
    return test


class FlagPlan:
    """Lazy plan of the cleaning workload over one pings table and one cluster-cell list.

    ``devices`` optionally restricts the job to some devices (a list of ids or a DataFrame of
    requests with ``id_input``), matched case-insensitively on the raw id. ``hashed`` shows
    devices by the MD5 digest of the lower-cased id.
    """

    def __init__(
        self,
        pings: DataFrame,
        cells: DataFrame,
        devices: Iterable[str] | DataFrame | None = None,
        hashed: bool = False,
        gate: GateConfig = GATE,
        cfg: FlagConfig = FLAGS,
    ):
        if devices is not None:
            pings = select_devices(pings, devices)
        self.pings = pings
        self.cells = cells
        self.hashed = hashed
        self.gate = gate
        self.cfg = cfg

    # ---- inputs ---------------------------------------------------------------------------
    @cached_property
    def normalized(self) -> DataFrame:
        """Gated, normalised reports (one row per gated report)."""
        return normalize_pings(self.pings, self.gate, hashed=self.hashed)

    @cached_property
    def weighted(self) -> DataFrame:
        """Distinct normalised reports with their ``copies`` count."""
        return collapse_copies(self.normalized)

    @cached_property
    def minutes(self) -> DataFrame:
        """Device-minute summary."""
        return minute_summary(self.normalized.withColumn("copies", F.lit(1).cast("long")), self.cfg)

    @cached_property
    def timeline(self) -> DataFrame:
        """Device-minute summary with every minute-level rule applied."""
        return device_timeline(deal_by_device(self.minutes), self.cfg)

    # ---- report level ---------------------------------------------------------------------
    @cached_property
    def _cell_set(self) -> DataFrame:
        """Distinct cluster cells, marked for broadcast when their count is small."""
        return broadcast_if_small(self.cells.select(F.col("specific_geo").alias("_cell")).distinct())

    def _stacked(self, rows: DataFrame) -> DataFrame:
        cells = self._cell_set
        marked = rows.join(cells, rows["geo"] == cells["_cell"], "left")
        return marked.withColumn("is_stacked", F.when(F.col("_cell").isNotNull(), 1).otherwise(0)).drop("_cell")

    @cached_property
    def detail_weighted(self) -> DataFrame:
        """Every flag and intermediate value per distinct report part, with ``copies``.

        Each distinct report becomes one or two parts: the minute's first report (weight 1)
        and the rest of its copies, which repeat the first in the same minute.
        """
        # Dealt by minute once: the summary is made, and joined, where the reports are. Only what the
        # timeline reads goes on to the devices' tasks, and only what it adds comes back.
        rows = minute_key(self.weighted).repartition(*MINUTE_KEY)
        # (Every minute has rows. Asking for them keeps the reports' columns alike in all uses, so that
        # they are dealt once for all.)
        minutes = minute_summary(rows, self.cfg, minute=MINUTE_KEY[1:]).where("rows > 0")
        read = minutes.select(
            *MINUTE_KEY, "datetime", "rows", "main_latitude", "main_longitude", F.struct("head.supply_id", "head.geo").alias("head")
        )
        t = device_timeline(deal_by_device(read), self.cfg)
        t = t.select(*MINUTE_KEY, *[c for c in t.columns if c not in read.columns])
        minutes = minutes.drop("datetime").withColumnRenamed("rows", "minute_rows").join(t, list(MINUTE_KEY))
        d = rows.join(minutes, list(MINUTE_KEY))
        same_ingest = _same("created_at", "head.created_at") & _same("latitude", "head.latitude")
        same_ingest = same_ingest & _same("longitude", "head.longitude")
        is_head = same_ingest & _same("supply_id", "head.supply_id") & _same("ping_id", "head.ping_id")
        is_head = is_head & _same("geo", "head.geo") & _same("country", "head.country")
        d = d.withColumns({"is_late": F.when(same_ingest, 0).otherwise(1), "_is_head": is_head})
        parts = F.when(
            F.col("_is_head"),
            F.array(
                F.struct(F.lit(1).cast("long").alias("w"), F.lit(True).alias("h")),
                F.struct((F.col("copies") - 1).alias("w"), F.lit(False).alias("h")),
            ),
        ).otherwise(F.array(F.struct(F.col("copies").alias("w"), F.lit(False).alias("h"))))
        d = d.withColumn("_part", F.explode(parts)).where(F.col("_part.w") > 0)
        d = d.withColumns({"copies": F.col("_part.w"), "_head": F.col("_part.h")}).drop("_part")
        head = F.col("_head")
        dated = F.col("datetime").isNotNull()
        d = d.withColumns(
            {
                "is_dupe": F.when(head, 0).when(dated, 1).otherwise(0),
                "is_replay": F.when(head, F.col("minute_replay")).otherwise(0),
                "is_infected": F.when(
                    F.coalesce(F.array_contains("infected_regions", region_key(F.col("supply_id"), F.col("geo"), self.cfg)), F.lit(False)),
                    1,
                ).otherwise(0),
                "dist_travelled": F.when(head, F.col("head_dist")).otherwise(F.lit(0.0)),
                "min_dif": F.when(head, F.col("head_min_dif")).when(dated, F.lit(0).cast("long")),
                "km_per_min": F.when(head, F.col("head_kpm")).when(dated, F.lit(0.0)),
                "prev_replay_datetime": F.when(head, F.col("prev_replay_datetime")).otherwise(F.col("datetime")),
                "day_diff": F.when(head, F.col("day_diff")).when(dated, F.lit(0)),
                "min_diff": F.when(head, F.col("min_diff")).when(dated, F.lit(0)),
                "travel_flag": F.when(head, F.col("travel_flag")).otherwise(0),
            }
        )
        return self._stacked(d.drop("_is_head", "_minute", "_no_minute", "infected_regions", "head"))

    @cached_property
    def detail(self) -> DataFrame:
        """Every flag and intermediate value, one row per gated report."""
        return spread_copies(self.detail_weighted, by=("id", "datetime", "created_at", "ping_id"))

    # ---- outputs --------------------------------------------------------------------------
    @cached_property
    def flagged_weighted(self) -> DataFrame:
        return self.detail_weighted.select(*FLAGGED_OUT, "copies", "geo")

    def flagged(self, in_place: bool = False) -> DataFrame:
        """One row per gated report: 7 identity columns and the 7 flags.

        With ``in_place`` copies are expanded where they are, for tables that are dealt anew when stored.
        """
        if in_place:
            return expand_copies(self.detail_weighted.select(*FLAGGED_OUT, "copies"), in_place=True)
        return self.detail.select(*FLAGGED_OUT)

    @cached_property
    def clean_weighted(self) -> DataFrame:
        """Clean reports (no flag set) with the previous clean report's canonical position.

        One window per device in report order over the distinct clean reports. A device has
        at most one dated clean report per minute (a later report of the minute is a dupe),
        so the window's size is bounded by the device's minutes plus its undated clean
        reports. Where one row stands for several identical undated reports, the first copy
        follows the previous row and the others follow the first (same position).
        """
        ok = self.detail_weighted.where(_all_zero(FLAGS_OUT))
        ok = ok.select(*FLAGGED_OUT, "latitude", "longitude", "ping_id", "geo", "copies")
        order = [F.col("datetime").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in MINUTE_ORDER]
        by_device = Window.partitionBy("id").orderBy(*order)
        ok = ok.withColumns(
            {
                "_prev_lat": F.lag("main_latitude").over(by_device),
                "_prev_lon": F.lag("main_longitude").over(by_device),
            }
        )
        parts = F.when(
            F.col("copies") > 1,
            F.array(
                F.struct(F.lit(1).cast("long").alias("w"), F.lit(True).alias("h")),
                F.struct((F.col("copies") - 1).alias("w"), F.lit(False).alias("h")),
            ),
        ).otherwise(F.array(F.struct(F.col("copies").alias("w"), F.lit(True).alias("h"))))
        ok = ok.withColumn("_part", F.explode(parts))
        ok = ok.withColumns(
            {
                "copies": F.col("_part.w"),
                "prev_latitude": F.when(F.col("_part.h"), F.col("_prev_lat")).otherwise(F.col("main_latitude")),
                "prev_longitude": F.when(F.col("_part.h"), F.col("_prev_lon")).otherwise(F.col("main_longitude")),
            }
        )
        return ok.select(*CLEAN_OUT, "copies")

    def clean(self) -> DataFrame:
        """Each device's clean track, one row per clean report.

        Only undated clean reports can repeat (a dated repeat is a dupe), so the expansion of
        weighted rows happens in place, in chunks, without another shuffle.
        """
        return expand_copies(self.clean_weighted, in_place=True).select(*CLEAN_OUT)

    # ---- ranks (diagnostic views) ---------------------------------------------------------
    # Ranks (ties share, gaps follow) are copy-weighted running sums over the distinct reports
    # of a device-minute, of which only the columns shown are kept.
    def _ranked_in_minute(self, columns: Iterable[str], order: Iterable[str], name: str) -> DataFrame:
        minute = Window.partitionBy(*MINUTE_KEY)
        ordered = minute.orderBy(*[F.col(c).asc_nulls_last() for c in order])
        peers = Window.partitionBy(*MINUTE_KEY, *order)
        rows = minute_key(collapse_copies(self.normalized.select(*columns)))
        return rows.withColumn(name, (F.sum("copies").over(ordered) - F.sum("copies").over(peers) + 1).cast("int"))

    def ingest_ranks(self) -> DataFrame:
        """Per report: ``ingest_order`` in its device-minute, and whether it is late."""
        columns = ["ping_id", "id", "datetime", "created_at", "latitude", "longitude"]
        r = self._ranked_in_minute(columns, INGEST_ORDER, "ingest_order").select(*columns, "ingest_order", "copies")
        return spread_copies(r.withColumn("is_late", F.when(F.col("ingest_order") > 1, 1).otherwise(0)), by=columns[:4])

    def replay_ranks(self) -> DataFrame:
        """Per report: its recurrence group, and ``replay_order`` in it.

        The rank in the minute follows the reports of the group's earlier minutes.
        """
        columns, group = ["ping_id", "id", "datetime", "created_at"], ["weekday", "minute_mod15", "lat4", "lon4"]
        t = minute_key(self.timeline).select(*MINUTE_KEY, *group, "rows_before")
        r = self._ranked_in_minute(columns, ["created_at"], "_rank").join(t, list(MINUTE_KEY))
        order = (F.col("rows_before") + F.col("_rank")).cast("int").alias("replay_order")
        return spread_copies(r.select(*columns, *group, order, "copies"), by=columns)
