"""Turn logged chats with tool calls into canonical JSON, in SQL functions alone.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may make ``tool_calls``, each with an
``id``, a tool ``name``, JSON ``arguments`` and the ids of the calls that it ``depends_on``. A
message with the role ``tool`` is the result of the call named by its ``tool_call_id``, and may have
been logged at any turn.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeat.llm.expressions import let
from daybeat.llm.json_schema import conforms_to_schema
from daybeat.operators.joins import join_lookup, salted_join
from daybeat.workspace import materialize, empty_dataframe

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
OPTIONAL_COLUMNS_SCHEMA = f"tool_calls: {TOOL_CALLS_SCHEMA}, tool_call_id: string"
ROLES = ("system", "user", "assistant", "tool")
# The rank of a message that stays where it was logged. A linked result takes that of its call.
OWN_TURN_RANK = -1
# The messages of a turn are numbered in bands that share this many leading bits of their hash.
BAND_BITS = 8


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping], turns_per_part: int = 1024
) -> DataFrame:
    """One row for each conversation, with its ``json`` and the ``problems`` found in it.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. Messages are ordered by
    turn. The calls of a message are ordered so that each follows those it depends on, and their
    results follow the message in that order. The JSON has sorted keys, no spare white space and no
    null members, arguments included, so logs that differ only in spelling give the same text.

    Nothing is left out for being wrong. The problems are ``unknown_tool``, ``malformed_arguments``
    (kept as a string), ``invalid_arguments``, ``dependency_cycle``, ``unknown_dependency``,
    ``repeated_call_id``, ``missing_result``, ``orphan_result`` (left at its own turn), and for
    nulls ``missing_turn`` (placed last), ``missing_text`` and ``unknown_role``. An id links its
    first call with its first result. Repeated rows count once, equal turns are ordered by a hash,
    a null ``conv_id`` is a conversation of its own, and no rows give no rows. Empty and long texts
    are kept as they are, and no other column is read.

    So that no row outgrows a task, a conversation has one ``part`` for every ``turns_per_part``
    turns; missing turns end part 0. A part with at least four times that many distinct messages is
    cut into consecutive ``piece`` rows of about ``2 * turns_per_part``, never between a call and
    its result. Read in the order of ``piece``, they give the messages of the uncut part.
    """
    log = _add_message_keys(messages).withColumn(
        "calls", sort_calls_topologically(F.col("calls"))
    )
    calls = materialize(_extract_call_ids(log))
    is_result = F.col("role").eqNullSafe("tool")
    links = materialize(_link_calls_to_results(calls, log.filter(is_result)))
    faults = F.flatten(F.transform("calls", lambda call: _validate_call(call, tools)))
    entries = (
        _build_message_entries(
            log.filter(~is_result), F.col("place"), F.lit(OWN_TURN_RANK), faults
        )
        .unionByName(_position_tool_results(log.filter(is_result), links))
        .unionByName(_find_duplicate_call_ids(calls, links), allowMissingColumns=True)
        .unionByName(_find_unknown_dependencies(calls, links), allowMissingColumns=True)
    )
    pieces = _pieces(_find_oversized_parts(log, links, turns_per_part), turns_per_part)
    return _assemble_conversations(entries, pieces, turns_per_part)


def sort_calls_topologically(calls: Column) -> Column:
    """Sort a message's calls by Kahn's algorithm; those that a cycle holds up go last, ``stuck``.

    Each step releases, in their logged order, the calls that wait for no unreleased one.
    """

    def release(state: Column, _: Column) -> Column:
        def is_held(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["depends_on"], state["waiting"]["id"]),
                F.lit(False),
            )

        free = F.filter(state["waiting"], lambda call: ~is_held(call))
        following = let(
            free,
            lambda freed: _progress(
                F.concat(state["done"], freed),
                F.filter(state["waiting"], is_held),
                F.size(freed) > 0,
            ),
        )
        return F.when(state["moving"], following).otherwise(state)

    def finish(state: Column) -> Column:
        return F.transform(
            F.concat(state["done"], state["waiting"]),
            lambda call, rank: call.withField("stuck", rank >= F.size(state["done"])),
        )

    return F.aggregate(
        calls, _progress(F.slice(calls, 1, 0), calls, F.lit(True)), release, finish
    )


def _progress(done: Column, waiting: Column, moving: Column) -> Column:
    return F.struct(
        done.alias("done"), waiting.alias("waiting"), moving.alias("moving")
    )


def _add_message_keys(messages: DataFrame) -> DataFrame:
    """Messages under keys that are never null: their ``chat`` and their ``place`` in it."""
    optional = empty_dataframe(messages.sparkSession, OPTIONAL_COLUMNS_SCHEMA)
    present = [name for name in optional.columns if name in messages.columns]
    complete = messages.select("conv_id", "turn", "role", "text", *present).unionByName(
        optional, allowMissingColumns=True
    )
    fields = ("id", "name", "arguments", "depends_on")
    made = F.transform(
        "tool_calls", lambda call: F.struct(*(call[name] for name in fields))
    )
    asked = F.when(~F.col("role").eqNullSafe("tool"), made.cast(TOOL_CALLS_SCHEMA))
    content = F.xxhash64(
        F.isnull("role"), "role", "text", F.to_json("tool_calls"), "tool_call_id"
    )
    return complete.select(
        F.struct("conv_id").alias("chat"),
        F.struct(
            F.isnull("turn").alias("late"), "turn", content.alias("content")
        ).alias("place"),
        "role",
        "text",
        F.coalesce(asked, F.array().cast(TOOL_CALLS_SCHEMA)).alias("calls"),
        F.col("tool_call_id").alias("call_id"),
    )


def _extract_call_ids(log: DataFrame) -> DataFrame:
    """All that linking needs of a call: its place, its id, and what it ``needs`` of other messages.

    Arguments can be as long as any text, so they stay behind and are checked in their message.
    """

    def ids(call: Column) -> Column:
        needs = F.array_except(call["depends_on"], F.array_compact("calls.id"))
        return F.struct(call["id"].alias("call_id"), needs.alias("needs"))

    made = F.posexplode_outer(F.transform("calls", ids)).alias("rank", "call")
    listed = log.select("chat", "place", made).dropna(subset="rank")
    return listed.select("chat", "place", "rank", "call.*")


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """The first call and first result of each id. One row a side, so no id can multiply or skew."""
    position = F.struct("place", "rank")
    first_calls = calls.groupBy("chat", "call_id").agg(
        F.min(position).alias("asked"),
        (F.max(position) > F.min(position)).alias("repeated"),
    )
    first_results = results.groupBy("chat", "call_id").agg(
        F.min("place").alias("answered")
    )
    return first_calls.dropna(subset="call_id").join(
        first_results.hint("shuffle_hash"), ["chat", "call_id"], "left"
    )


def _position_tool_results(results: DataFrame, links: DataFrame) -> DataFrame:
    answers = links.filter(F.isnotnull("answered")).select(
        "chat", F.col("answered").alias("place"), "asked"
    )
    return _build_message_entries(
        join_lookup(results, answers, ["chat", "place"], "left"),
        F.coalesce("asked.place", "place"),
        F.coalesce("asked.rank", F.lit(OWN_TURN_RANK)),
        _collect_errors(orphan_result=F.isnull("asked")),
    )


def _build_message_entries(
    messages: DataFrame, place: Column, rank: Column, problems: Column
) -> DataFrame:
    """Each message as JSON, where it belongs, and what is wrong with it."""

    def serialise(call: Column) -> Column:
        logged = call["arguments"]
        arguments = F.coalesce(F.try_parse_json(logged), logged.cast("variant"))
        return F.struct(
            arguments.alias("arguments"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    has_calls = F.size("calls") > 0
    message = F.struct(
        F.col("text").alias("content"),
        "role",
        F.col("call_id").alias("tool_call_id"),
        F.when(has_calls, F.transform("calls", serialise)).alias("tool_calls"),
    )
    found = _collect_errors(
        missing_turn=F.col("place.late"),
        missing_text=F.isnull("text") & ~has_calls,
        unknown_role=F.isnull("role") | ~F.col("role").isin(*ROLES),
    )
    return messages.select(
        "chat",
        place.alias("place"),
        rank.alias("rank"),
        F.to_json(message, {"ignoreNullFields": "true"}).alias("json"),
        F.size("calls").alias("calls"),
        F.concat(found, problems).alias("problems"),
    )


def _validate_call(call: Column, tools: Mapping[str, Mapping]) -> Column:
    """The problems that a call shows by itself."""
    name = call["name"]

    def check(arguments: Column) -> Column:
        fits = [
            F.when(name == tool, conforms_to_schema(arguments, schema))
            for tool, schema in tools.items()
        ]
        return _collect_errors(
            unknown_tool=F.isnull(name) | ~name.isin(list(tools)),
            malformed_arguments=F.isnull(arguments),
            invalid_arguments=F.isnotnull(arguments) & ~F.coalesce(*fits, F.lit(True)),
            dependency_cycle=call["stuck"],
        )

    return let(F.try_parse_json(call["arguments"]), check)


def _find_duplicate_call_ids(calls: DataFrame, links: DataFrame) -> DataFrame:
    repeated = materialize(links.filter("repeated").select("chat", "call_id", "asked"))
    sharing = join_lookup(calls, repeated, ["chat", "call_id"])
    return _build_error_entries(
        sharing.filter(F.struct("place", "rank") > F.col("asked")), "repeated_call_id"
    )


def _find_unknown_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    needs = calls.select(
        "chat", "place", F.explode("needs").alias("call_id")
    ).distinct()
    linked = salted_join(
        materialize(needs), links, ["chat", "call_id"], ["place"], "left"
    )
    unmet = linked.filter(F.isnull("asked") | (F.col("asked.place") > F.col("place")))
    return _build_error_entries(unmet, "unknown_dependency")


def _build_error_entries(messages: DataFrame, problem: str) -> DataFrame:
    """Entries without JSON, which only carry a problem to their conversation."""
    return messages.select("chat", "place", F.array(F.lit(problem)).alias("problems"))


def _collect_errors(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(holds, name) for name, holds in conditions.items()))
    )


def _build_part_key(turns_per_part: int) -> Column:
    part = F.floor(F.col("place.turn") / turns_per_part)
    return F.struct("chat.conv_id", F.coalesce(part, F.lit(0)).alias("part")).alias(
        "section"
    )


def _is_oversized(messages: str, turns_per_part: int) -> Column:
    return F.col(messages) >= 4 * turns_per_part


def _find_oversized_parts(
    log: DataFrame, links: DataFrame, turns_per_part: int
) -> DataFrame:
    """The final ``place`` and ``rank`` of each distinct message in the parts that may need a cut.

    A part has no more messages than rows, so counting rows spares all other parts a shuffle.
    """
    section = _build_part_key(turns_per_part)
    own_turn = F.lit(OWN_TURN_RANK).alias("rank")
    moved = links.filter(F.isnotnull("answered"))
    taken = log.select("chat", "place", own_turn).unionByName(
        moved.select("chat", "asked.*")
    )
    vacated = moved.select("chat", F.col("answered").alias("place"), own_turn)
    busy = materialize(
        taken.groupBy(section).count().filter(_is_oversized("count", turns_per_part))
    )

    def in_busy_parts(places: DataFrame) -> DataFrame:
        return join_lookup(
            places.select(section, "place", "rank"), busy, "section", "semi"
        )

    return materialize(in_busy_parts(taken).subtract(in_busy_parts(vacated)))


def _pieces(crowded: DataFrame, turns_per_part: int) -> DataFrame:
    """The ``piece`` of each place in a crowded part, by the number of messages before it.

    Bands are numbered apart and only their sizes meet, so no task has to sort a whole part.
    """
    leading = F.shiftright("place.content", 64 - BAND_BITS)
    banded = crowded.withColumn("band", F.col("place").withField("content", leading))
    part = Window.partitionBy("section")
    band = Window.partitionBy("section", "band")
    bands = (
        banded.groupBy("section", "band")
        .count()
        .withColumn(
            "before", F.sum("count").over(part.orderBy("band")) - F.col("count")
        )
        .withColumn("total", F.sum("count").over(part))
        .filter(_is_oversized("total", turns_per_part))
    )
    position = F.col("before") + F.rank().over(band.orderBy("place")) - 1
    return materialize(
        banded.join(bands, ["section", "band"])
        .withColumn("piece", F.floor(position / (2 * turns_per_part)))
        .filter(F.col("rank") == OWN_TURN_RANK)
        .select("section", "place", "piece")
    )


def _assemble_conversations(
    entries: DataFrame, pieces: DataFrame, turns_per_part: int
) -> DataFrame:
    entry = F.struct("place", "rank", "json", "calls", "problems")
    gathered = (
        join_lookup(
            entries.select("*", _build_part_key(turns_per_part)),
            pieces,
            ["section", "place"],
            "left",
        )
        .groupBy(
            "section.conv_id", "section.part", F.zeroifnull("piece").alias("piece")
        )
        .agg(F.sort_array(F.collect_set(entry)).alias("entries"))
    )
    texts = F.array_compact("entries.json")
    calls = F.aggregate(
        "entries.calls", F.lit(0), lambda total, n: total + F.zeroifnull(n)
    )
    # A linked result has moved to its call, so counting them shows whether a call has none.
    answered = F.size(F.filter("entries.rank", lambda rank: rank != OWN_TURN_RANK))
    unanswered = _collect_errors(missing_result=answered < calls)
    problems = F.sort_array(F.array_union(F.flatten("entries.problems"), unanswered))
    return gathered.select(
        "conv_id",
        "part",
        "piece",
        F.size(texts).alias("messages"),
        calls.alias("tool_calls"),
        problems.alias("problems"),
        F.concat(F.lit('{"messages":['), F.array_join(texts, ","), F.lit("]}")).alias(
            "json"
        ),
    )
