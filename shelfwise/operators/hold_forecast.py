"""When every waiting hold can expect a copy, and which."""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import label
from shelfwise.functions.sequence import number_rows
from shelfwise.operators.lending import reservation_queue

TURNS = 10_000  # turns of one copy that are listed at a time


def _copies_in_use(copies: DataFrame, loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Copies that can be lent again, each with the day it is first free."""
    due = loans.filter("return_date IS NULL AND copy_id IS NOT NULL").groupBy("copy_id").agg(F.max("due_date").alias("_due"))
    gone = F.coalesce(label("status").isin("lost", "withdrawn"), F.lit(False))
    return copies.filter(~gone).select("book_id", "copy_id").dropna().distinct().join(due, "copy_id", "left").select(
        "book_id", "copy_id", F.greatest(F.lit(as_of), "_due").alias("free"))


def _serve_named(loan_days: int):
    """Turns of the copies that holds ask for by name.

    Rows come by book, its copies first and then these holds in queue order.
    Other holds are only a number here: how many were served before."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book, free, first, served = None, {}, [], 0
        for batch in batches:
            taken = []
            for row in batch.itertuples(index=False):
                if row.book_id != book:
                    book, free, first, served = row.book_id, {}, [], 0
                if row.queue_position == 0:
                    free[row.copy_id] = row.day
                    heapq.heappush(first, (row.day, row.copy_id))
                    continue
                while served < row.others_before:
                    day, copy = first[0]
                    if free[copy] == day:
                        free[copy] = day + loan_days
                        served += 1
                    # Also where a named hold has moved the copy on since.
                    heapq.heapreplace(first, (free[copy], copy))
                taken.append((book, row.queue_position, row.copy_id, free[row.copy_id]))
                free[row.copy_id] += loan_days
            yield pd.DataFrame(taken, columns=["book_id", "queue_position", "copy_id", "day"], dtype="int64")

    return run


def forecast_hold_dates(reservations: DataFrame, copies: DataFrame, loans: DataFrame, as_of: dt.date,
                        loan_days: int = 14) -> DataFrame:
    """The copy that each waiting hold will get, and the day it is ready.

    Holds are served in queue order.  One that names a copy waits for it; any
    other takes the copy of its book that is free earliest, then the one with
    the smallest id.  A copy is free from ``as_of`` or, if it is out, from its
    due date when that is later, and again ``loan_days`` after each hold.
    Returns ``reservation_id, copy_id, ready_date``, both NULL for holds that no
    copy can fill: lost, withdrawn and unknown copies and copies of other books.

    A copy's turns lie ``loan_days`` apart.  Holds without a named copy take
    turns in order of day and copy, so the k-th of them gets the k-th turn that
    no named hold takes: a numbering and a join, spread over all tasks however
    long one book's queue is.  Only the named holds of a book, and its copies
    if it has such holds, pass through one task in order.
    """
    if loan_days < 1:
        raise ValueError("loan_days must be at least 1")
    queue = number_rows(
        reservation_queue(reservations).select(
            "reservation_id", "book_id", "copy_id", "queue_position", F.col("copy_id").isNotNull().alias("named")),
        ["book_id", "named"], [F.col("queue_position").asc()], "place")
    usable = _copies_in_use(copies, loans, as_of).checkpoint()

    named = queue.filter("named").join(usable.select("book_id", "copy_id"), ["book_id", "copy_id"]).select(
        "book_id", "copy_id", "queue_position", (F.col("queue_position") - F.col("place")).alias("others_before"),
        F.lit(0).alias("day"))
    theirs = usable.join(named.select("book_id").distinct(), "book_id").select(
        "book_id", "copy_id", F.lit(0).cast("long").alias("queue_position"), F.lit(0).cast("long").alias("others_before"),
        F.unix_date("free").alias("day"))
    taken = (theirs.unionByName(named).repartition("book_id").sortWithinPartitions("book_id", "queue_position")
             .mapInPandas(_serve_named(loan_days), "book_id long, queue_position long, copy_id long, day long")
             .select("book_id", "queue_position", "copy_id", F.date_from_unix_date(F.col("day").cast("int")).alias("ready_date"))
             .checkpoint())

    # By the last day, the copies free until some day have had a turn for every hold.
    waiting = queue.groupBy("book_id").agg(F.count(F.lit(1)).alias("holds"))
    so_far = F.sum("n").over(Window.partitionBy("book_id").orderBy("free"))
    last = usable.groupBy("book_id", "free").agg(F.count(F.lit(1)).alias("n")).withColumn("n", so_far).join(
        waiting, "book_id").groupBy("book_id").agg(
        F.min(F.date_add("free", ((F.ceil(F.col("holds") / F.col("n")) - 1) * loan_days).cast("int"))).alias("last"))
    turns = usable.join(last, "book_id").filter("free <= last").withColumn(
        "n", F.floor(F.date_diff("last", "free") / loan_days).cast("int")).withColumn(
        "start", F.explode(F.sequence(F.lit(0), "n", F.lit(TURNS)))).withColumn(
        "turn", F.explode(F.sequence("start", F.least(F.col("n"), F.col("start") + TURNS - 1)))).select(
        "book_id", "copy_id", F.date_add("free", F.col("turn") * loan_days).alias("ready_date"))
    left = number_rows(turns.join(taken, ["book_id", "copy_id", "ready_date"], "left_anti"), ["book_id"],
                       [F.col("ready_date").asc(), F.col("copy_id").asc()], "place")

    others = queue.filter("NOT named").select("reservation_id", "book_id", "place").join(left, ["book_id", "place"], "left")
    return others.select("reservation_id", "copy_id", "ready_date").unionByName(
        queue.filter("named").select("reservation_id", "book_id", "queue_position").join(
            taken, ["book_id", "queue_position"], "left").select("reservation_id", "copy_id", "ready_date"))
