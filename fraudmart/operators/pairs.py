"""Find pairs of members that co-occur repeatedly, without enumerating every co-occurring pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fraudmart.operators.fan_out import join_all
from fraudmart.operators.joins import lookup
from fraudmart.storage.scratch import materialize


def find_repeated_cooccurrences(member_events: DataFrame) -> DataFrame:
    """Return ``first``, ``second`` and ``event`` for all co-occurrences of pairs that co-occur in two or more topics.

    ``member_events`` has ``member`` and ``event``, a struct with a ``topic`` field; ``first`` is the lower member.
    The result may contain duplicates and pairs that co-occur in only one topic, so the caller must still group
    and count.

    Two members sharing two events form a 4-cycle, and each cycle is found from its highest-degree node (Chiba and
    Nishizeki, "Arboricity and subgraph listing algorithms"):

    * From a member, by pairing it with the others at events whose degree is no higher than its own.
    * From an event, by grouping its members by the lower-degree events they also appear in. Members in the
      same group already co-occur twice, so all of their pairs qualify.

    The cost of a large event is therefore linear rather than quadratic in its size, and no pair is missed.
    The pairs of a large fraud ring, which all qualify, are generated in blocks across all tasks.
    """
    edges = _with_degree_ranks(member_events.select("member", "event").distinct())
    pairs = _pairs_from_high_degree_members(edges).unionByName(
        _pairs_from_high_degree_events(edges)
    )
    return pairs.selectExpr(
        "least(member, partner) AS first",
        "greatest(member, partner) AS second",
        "event",
    )


def _pairs_from_high_degree_members(edges: DataFrame) -> DataFrame:
    partners = edges.selectExpr(
        "member AS partner", "member_rank AS partner_rank", "event"
    )
    pairs = join_all(
        edges.filter("member_rank.load >= event_rank.load"),
        [partners],
        "event",
        "inner",
    )
    return pairs.filter("member_rank > partner_rank").select(
        "member", "partner", "event"
    )


def _pairs_from_high_degree_events(edges: DataFrame) -> DataFrame:
    high_degree_events = edges.filter("event_rank.load > member_rank.load").select(
        "event", "event_rank", "member"
    )
    other_events = edges.selectExpr("event_rank AS smaller", "member")
    grouped = (
        join_all(high_degree_events, [other_events], "member", "inner")
        .filter("event_rank > smaller AND event.topic != smaller.event.topic")
        .selectExpr(
            "member",
            "stack(2, event_rank, smaller.event, smaller, event) AS (rank, other)",
        )
        .select("member", "rank.*", "other")
    )
    # A fraud ring that shares many events produces many identical groups. If an event's groups contain more
    # pairs than the event itself, merge them to avoid generating the same pairs once per group.
    group_sizes = grouped.groupBy("event", "load", "other").count()
    ring_flags = group_sizes.groupBy("event", "load").agg(
        expr("sum(pow(count, 2) - count) > pow(load, 2) AS is_ring")
    )
    with_ring_flag = lookup(grouped, ring_flags.filter("is_ring").drop("load"), "event")
    groups = with_ring_flag.selectExpr(
        "member", "struct(event, IF(is_ring, NULL, other) AS other) AS group"
    )
    groups = materialize(groups.distinct())

    pairs = join_all(
        groups, [groups.withColumnRenamed("member", "partner")], "group", "inner"
    )
    return pairs.filter("member < partner").select("member", "partner", "group.event")


def _with_degree_ranks(member_events: DataFrame) -> DataFrame:
    """Rank members and events by degree. Drop single-topic members and single-member events, which cannot qualify."""
    members = member_events.groupBy("member").agg(
        expr("struct(count(*) AS load, member) AS member_rank"),
        expr("min(event.topic) < max(event.topic) AS is_varied"),
    )
    edges = lookup(
        member_events, members.filter("is_varied").drop("is_varied"), "member", "inner"
    )
    events = member_events.groupBy("event").agg(
        expr("struct(count(*) AS load, event) AS event_rank")
    )
    return materialize(
        lookup(edges, events.filter("event_rank.load > 1"), "event", "inner")
    )
