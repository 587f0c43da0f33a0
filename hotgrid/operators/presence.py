"""How many different visitors each place has in every rolling span of days.

A visit keeps its visitor present for the whole span, or until the visitor's next visit there. These stretches don't
overlap, so arrivals and departures can be summed by place and day, and running sums count every visitor once. No set of
visitors is ever held, and no visit is copied to the days of its span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.session import cut_lineage


def rolling_visitors(visits: DataFrame, place: list[str], visitor: str, span: int) -> DataFrame:
    """Visitors of each place in the `span` days up to each day, and in as many days before: place, day, visitors, previous.

    `visits` has the place, the visitor and a whole number `day`; repeated rows change nothing. There is a row for each
    day up to the last one of the table on which either number is above 0.
    """
    day = F.col("day")
    again = F.lead("day").over(Window.partitionBy(*place, visitor).orderBy("day"))
    stays = visits.select(*place, visitor, "day").distinct().select(*place, "day", F.least(day + span, again).alias("until"))
    moves = F.array(F.struct(day, F.lit(1).alias("change"), day.alias("seen")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"), F.lit(None).alias("seen")))
    changes = stays.select(*place, F.inline(moves)).groupBy(*place, "day").agg(F.sum("change").alias("change"), F.max("seen").alias("seen"))
    changes = cut_lineage(changes)  # A row for each place and day at most.
    last = changes.agg(F.max("seen")).first()[0]

    # Whatever changes now changes the earlier span's number one span later.
    now = F.struct(day, F.col("change").alias("now"), F.lit(0).cast("bigint").alias("then"))
    later = F.struct((day + span).alias("day"), F.lit(0).cast("bigint").alias("now"), F.col("change").alias("then"))
    both = changes.select(*place, F.inline(F.array(now, later))).groupBy(*place, "day").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    order = Window.partitionBy(*place).orderBy("day")
    levels = both.select(*place, "day", F.sum("now").over(order).alias("visitors"), F.sum("then").over(order).alias("previous"), F.lead("day").over(order).alias("next"))
    lasting = levels.where((F.col("visitors") + F.col("previous") > 0) & (day <= F.lit(last)))
    return lasting.select(*place, F.explode(F.sequence(day, F.least(F.col("next") - 1, F.lit(last)))).alias("day"), "visitors", "previous")
