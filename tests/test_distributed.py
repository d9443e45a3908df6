"""Tests comparing skew-resistant operations with native Spark or brute-force equivalents."""

import random
from itertools import combinations, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from gatebook.distributed import duplicates, graphs, joins, similarity, workspace
from gatebook.distributed.ranking import first_per_group, top_n_per_group
from gatebook.distributed.running import (
    WindowFrame,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tests.builders import column, create_df, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one hot key, many null keys and some null values."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdef"], [30, 10, *[1] * 6], k=600)
    records = [
        (key, step, rng.choice([None, *range(-5, 50)])) for step, key in enumerate(keys)
    ]
    return create_df(
        spark, "key string, step int, value long", rng.sample(records, len(records))
    )


@pytest.mark.parametrize("words", [1, 8, duplicates.BITMAP_WORDS])
def test_drop_wide_duplicates_matches_distinct_for_any_bitmap_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(duplicates, "BITMAP_WORDS", words)
    key_values = [None, *map(str, range(20))]
    records = [(a, b, b and f"{a} and {b}") for a, b in product(key_values, key_values)]
    duplicate_records = [*records[::5], *[records[1]] * 200]
    df = create_df(
        spark, "a string, b string, text string", records + duplicate_records
    )
    assert rows(duplicates.drop_wide_duplicates(df, ["a", "b"])) == rows(df.distinct())


def test_running_aggregates_match_native_window_functions(skewed):
    base_window = Window.partitionBy("key").orderBy("step")
    windows = {
        WindowFrame.UP_TO_HERE: base_window.rowsBetween(Window.unboundedPreceding, 0),
        WindowFrame.EARLIER: base_window.rowsBetween(Window.unboundedPreceding, -1),
        WindowFrame.LATER: base_window.rowsBetween(1, Window.unboundedFollowing),
    }
    running_aggs, native_aggs = {}, {}
    for frame, window in windows.items():
        running_aggs[f"sum_{frame.name}"] = running_sum("value", frame)
        native_aggs[f"sum_{frame.name}"] = zeroifnull(F.sum("value").over(window))
        running_aggs[f"max_{frame.name}"] = running_max("value", frame)
        native_aggs[f"max_{frame.name}"] = F.max("value").over(window)
        running_aggs[f"min_{frame.name}"] = running_min("step", frame)
        native_aggs[f"min_{frame.name}"] = F.min("step").over(window)
    actual = with_running_aggregates(skewed, ["key"], ["step"], **running_aggs)
    assert rows(actual) == rows(skewed.withColumns(native_aggs))


def test_running_aggregates_split_hot_key_across_partitions(spark):
    hot_key_df = spark.range(8_000).withColumn("key", lit("hot"))
    totals = with_running_aggregates(
        hot_key_df, ["key"], ["id"], total=running_sum("id")
    )
    partition_stats = totals.groupBy(spark_partition_id()).agg(
        count("total").alias("size"), F.max("total")
    )
    assert max(row.size for row in partition_stats.collect()) < 2_000


def test_top_n_and_first_per_group_match_row_number(skewed):
    rank = row_number().over(Window.partitionBy("key").orderBy("value", "step"))
    ranked = skewed.withColumn("row_rank", rank)
    assert rows(top_n_per_group(skewed, ["key"], ["value", "step"], 20)) == rows(
        ranked.filter("row_rank <= 20")
    )
    first_rows = ranked.filter("row_rank = 1").drop("row_rank")
    assert rows(first_per_group(skewed, ["key"], ["value", "step"])) == rows(first_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("looked_up", [["hot", "a", "z"], ["a"]])
def test_skewed_lookup_join_matches_native_join(
    spark, skewed, monkeypatch, how, looked_up
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    lookup = create_df(
        spark, "key string, extra string", [(key, key.upper()) for key in looked_up]
    )
    joined = joins.join_skewed_lookup(skewed, lookup, ["key"], how)
    assert rows(joined) == rows(skewed.join(lookup, "key", how))


def test_skewed_lookup_join_keeps_hot_key_in_multiple_partitions(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    joined = joins.join_skewed_lookup(
        skewed, create_df(spark, "key string", [("hot",)]), ["key"]
    )
    assert joined.select(spark_partition_id()).distinct().count() > 1


def test_broadcasts_only_within_row_limit(skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 599)
    assert joins.broadcast_if_small(skewed) is skewed
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 600)
    assert joins.broadcast_if_small(skewed) is not skewed


def test_broadcast_byte_limit_accounts_for_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.is_broadcastable(
        create_df(spark, "name string", [("x" * 900,), (None,)])
    )
    assert not joins.is_broadcastable(create_df(spark, "name string", [("x" * 1100,)]))


def test_many_to_many_join_matches_native_join_and_balances_partitions(
    skewed, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_CELL", 40)
    left = skewed.select("key", "step")
    right = skewed.select("key", "value")
    joined = joins.join_many_to_many(left, right, ["key"])
    assert rows(joined) == rows(left.join(right, "key"))
    partition_sizes = column(joined.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_temporary_steps_deletes_only_its_own_checkpoints(spark, tmp_path):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    existing = workspace.checkpoint_to_parquet(spark.range(1))
    with workspace.temporary_steps(spark):
        intermediate = workspace.checkpoint_to_parquet(existing)
        result = workspace.checkpoint_to_parquet(intermediate, f"{tmp_path}/result")
    assert [exists_on_disk(df) for df in (existing, intermediate, result)] == [
        True,
        False,
        True,
    ]


def test_connected_components_of_chain_star_and_pair(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1_000), 1_000)
    edges = [
        *zip(chain, chain[1:]),
        *[(1_000, leaf) for leaf in range(1_001, 1_500)],
        (-1, -2),
        (-2, -1),
    ]
    nodes_by_component = {}
    for node, component in graphs.connected_components(
        create_df(spark, "src int, dst int", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        sorted(chain),
        list(range(1_000, 1_500)),
    ]


def test_breadth_first_search_traverses_full_cycle(spark):
    def get_successors(nodes):
        return nodes.select(((col("id") + 1) % 25).alias("id"))

    assert rows(
        graphs.breadth_first_search(spark.range(1), get_successors, ["id"])
    ) == [(n, n) for n in range(25)]


@pytest.mark.parametrize(
    ("threshold", "crowd"), [(0.3, 0), (0.5, 0), (0.5, 45), (0.8, 1_000)]
)
def test_similar_sets_match_brute_force_jaccard(spark, monkeypatch, threshold, crowd):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    monkeypatch.setattr(similarity, "SETS_PER_SHARD", 20)
    rng = random.Random(1)
    sets = [{0, *rng.sample(range(1, 14), rng.randint(0, 9))} for _ in range(120)]
    members = [
        (set_id, len(items), item)
        for set_id, items in enumerate(sets)
        for item in items
    ]
    similar_pairs = similarity.find_similar_sets(
        create_df(spark, "set_id int, size int, item int", members), threshold
    )
    assert sorted(
        (min(a, b), max(a, b), overlap) for a, b, overlap, _ in similar_pairs.collect()
    ) == [
        (i, j, len(a & b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) / len(a | b) >= threshold
    ]


def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_strings_share_join_key_iff_edit_distance_is_one(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé📈", repeat=length)
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    join_keys = dict(
        df.select("text", similarity.one_edit_join_keys(col("text"))).collect()
    )
    for a, b in combinations(texts, 2):
        assert bool(set(join_keys[a]) & set(join_keys[b])) == (
            edit_distance(a, b) == 1
        ), (a, b)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first, second = (workspace.new_scratch_folder(spark, "test") for _ in range(2))
    assert first != second and first.startswith(workspace.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
