"""Weather station observations from fixed-width records (``weather_obs``).

Valid records are described in ``millrace.functions.weather``. Identical
valid lines are one observation (the smallest ``obs_id`` names it); a
*usable* reading has a temperature and quality 0 or 1.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions import weather as W
from millrace.functions.time import utc_date, utc_month_start, utc_year
from millrace.operators.lineage import cut
from millrace.session import fresh_dir
from millrace.sources import read_table
from millrace.sources.tables import SCHEMAS

OBS_COLUMNS = [
    "obs_id", "station", "obs_time", "latitude", "longitude", "elevation", "temperature", "quality", "pressure",
]


def distinct_valid_lines(raw: DataFrame) -> DataFrame:
    """(line, obs_id) per distinct valid line, obs_id the smallest of its copies."""
    return raw.where(W.is_valid(F.col("line"))).groupBy("line").agg(F.min("obs_id").alias("obs_id"))


def observations(raw: DataFrame) -> DataFrame:
    lines = distinct_valid_lines(raw)
    return lines.select("obs_id", *W.parsed_fields(F.col("line")))


def invalid_records(raw: DataFrame) -> DataFrame:
    return raw.select("obs_id", "source_file", W.invalid_reason(F.col("line")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def usable_readings(raw: DataFrame) -> DataFrame:
    """(station, obs_time, temp_tenths) for distinct usable lines."""
    lines = distinct_valid_lines(raw).where(W.usable_reading(F.col("line")))
    return lines.select(
        F.substring("line", 1, 6).alias("station"),
        W.obs_time(F.col("line")).alias("obs_time"),
        F.substring("line", 37, 5).cast("int").alias("t10"),
    )


def yearly_maximum(raw: DataFrame) -> DataFrame:
    """Highest usable temperature per UTC year with the station and time that reached it.

    The minimum of (-temperature, station, time) picks the maximum with the
    stated tie-breaks in one hash aggregation.
    """
    r = usable_readings(raw)
    agg = r.groupBy(utc_year("obs_time").alias("year")).agg(
        F.min(F.struct((-F.col("t10")).alias("neg"), "station", "obs_time")).alias("_m"),
        F.count(F.lit(1)).alias("readings"),
    )
    return agg.select(
        "year",
        (-F.col("_m.neg") / 10.0).alias("max_temp"),
        F.col("_m.station").alias("station"),
        F.col("_m.obs_time").alias("obs_time"),
        "readings",
    )


def monthly_stats(raw: DataFrame) -> DataFrame:
    r = usable_readings(raw)
    return r.groupBy("station", utc_month_start("obs_time").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.min("t10") / 10.0).alias("min_temp"),
        (F.max("t10") / 10.0).alias("max_temp"),
        (F.avg("t10") / 10.0).alias("mean_temp"),
    )


def moving_average(raw: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily means per station (calendar days, gaps allowed)."""
    r = usable_readings(raw)
    daily = r.groupBy("station", utc_date("obs_time").alias("day")).agg((F.avg("t10") / 10.0).alias("daily_mean"))
    w = Window.partitionBy("station").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "station",
        "day",
        "daily_mean",
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
        F.avg("daily_mean").over(w).alias("avg_7d"),
    )


def cycles(time: Column) -> list[Column]:
    """What temperature depends on at a station: the season, the time of day, and how the season changes the day."""
    date = utc_date(time)
    season = F.datediff(date, F.trunc(date, "year")) / 365.25 * (2 * math.pi)
    day = F.pmod(F.unix_seconds(time), F.lit(86400)) / 86400 * (2 * math.pi)
    yearly = [f(season * n) for n in (1, 2) for f in (F.cos, F.sin)]
    daily = [f(day * n) for n in (1, 2) for f in (F.cos, F.sin)]
    return [F.lit(1.0), *yearly, *daily, *[y * d for y in yearly[:2] for d in daily[:2]]]


def temperature_model(readings: DataFrame, prior: float = 5.0) -> DataFrame:
    """(station, weights): least-squares weights of ``cycles`` for each station, in °C; station null holds those of all readings.

    Only sums of products are shuffled, one row a station and task, so a station with
    very many readings costs no more than others. A station leans on the weights of all
    readings as if these were ``prior`` readings more, which decide where it has few.
    """
    size = len(cycles(F.lit(None).cast("timestamp")))
    rows = readings.select("station", *[c.alias(f"x{i}") for i, c in enumerate(cycles(F.col("obs_time")))], (F.col("t10") / 10).alias(f"x{size}"))
    pairs = [(i, j) for i in range(size) for j in range(i, size + 1)]
    sums = rows.groupBy("station").agg(F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).alias("sums"))
    sums = cut(sums)
    every = sums.agg(F.array(*[F.sum(F.get("sums", F.lit(n))) for n in range(len(pairs))])).first()[0]

    def solved(flat: list[float], start: np.ndarray) -> np.ndarray:
        table = np.zeros((size, size + 1))
        for (i, j), value in zip(pairs, flat):
            table[i, j] = value
            if j < size:
                table[j, i] = value
        square, target = table[:, :size], table[:, size]
        return start + np.linalg.solve(square + prior * np.eye(size), target - square @ start)

    nothing = np.zeros(size)
    usual = nothing if every[0] is None else solved(every, nothing)

    def solve(batches):
        for batch in batches:
            yield pd.DataFrame({"station": batch["station"], "weights": [solved(flat, usual).tolist() for flat in batch["sums"]]})

    kind = "station string, weights array<double>"
    return sums.mapInPandas(solve, kind).unionByName(readings.sparkSession.createDataFrame([(None, usual.tolist())], kind))


def estimated_temperatures(raw: DataFrame, model: DataFrame) -> DataFrame:
    """(obs_id, station, obs_time, estimate) of every distinct valid record without a usable temperature.

    Stations that the model doesn't know get the estimate of all readings.
    """
    gaps = distinct_valid_lines(raw).where(~W.usable_reading(F.col("line"))).select(
        "obs_id", F.substring("line", 1, 6).alias("station"), W.obs_time(F.col("line")).alias("obs_time")
    )
    usual = F.array(*[F.lit(float(w)) for w in model.where("station IS NULL").first()["weights"]])
    known = gaps.join(model.where("station IS NOT NULL"), "station", "left").withColumn("weights", F.coalesce("weights", usual))
    parts = [F.get("weights", F.lit(i)) * c for i, c in enumerate(cycles(F.col("obs_time")))]
    return known.select("obs_id", "station", "obs_time", sum(parts[1:], parts[0]).alias("estimate"))


def ingest_weather(spark: SparkSession, source: str, output: str) -> dict[str, int]:
    """Parse record files at ``source`` into ``output/observations`` (partitioned by year).

    Invalid records go to ``output/quarantine`` with their obs_id, source
    file and reason. Returns counts of valid, invalid and repeated lines.
    """
    raw = spark.read.schema(SCHEMAS["weather_obs"]).parquet(source)
    obs = observations(raw).withColumn("year", utc_year("obs_time"))
    obs.write.mode("overwrite").partitionBy("year").parquet(f"{output}/observations")
    invalid_records(raw).write.mode("overwrite").parquet(f"{output}/quarantine")
    n_obs = spark.read.parquet(f"{output}/observations").count()
    n_invalid = spark.read.parquet(f"{output}/quarantine").count()
    n_valid_rows = raw.where(W.is_valid(F.col("line"))).count()
    return {"valid": n_valid_rows, "invalid": n_invalid, "repeated": n_valid_rows - n_obs}


# ---------------------------------------------------------------- jobs over a data folder

def parse_weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "weather-ingest")
    ingest_weather(spark, f"{data_dir.rstrip('/')}/weather_obs.parquet", out)
    return spark.read.parquet(f"{out}/observations").select(*OBS_COLUMNS)


def max_temperature_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_maximum(read_table(spark, data_dir, "weather_obs"))


def station_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_stats(read_table(spark, data_dir, "weather_obs"))


def station_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_average(read_table(spark, data_dir, "weather_obs"))


def fill_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate wherever a record has no temperature or an erroneous one, by a model that is saved first."""
    raw = read_table(spark, data_dir, "weather_obs")
    saved = fresh_dir(spark, "temperature-model")
    temperature_model(usable_readings(raw)).write.parquet(saved)
    return estimated_temperatures(raw, spark.read.parquet(saved))
