"""Tests for physical plan structure and code paths used only for large or skewed data."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chromatally.operators import folders as folder_operators
from chromatally.operators import joins, swatches
from chromatally.operators import runs as run_operators
from chromatally.operators.copies import deduplicate_by_path
from chromatally.operators.ranking import range_partition, with_running_values
from chromatally.plans import (
    audit,
    colours,
    coverage,
    folders,
    folders_sql,
    rasters,
    runs,
    runs_sql,
    search,
    search_sql,
)
from chromatally.sources.tables import read_table, repartition_if_needed
from chromatally.workspace import default_settings
from tests.support import tables
from tests.support.compare import assert_matches_sql
from tests.test_stated_results import SQL_EQUIVALENCE_CASES


def get_executed_plan_nodes(df):
    """Run the query and return its physical plan nodes, excluding initial plans replaced by AQE."""
    df.collect()
    nodes, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if node == "== Initial Plan ==" else None
            nodes.append(re.sub(r"^\*\(\d+\) ", "", node))
    return nodes


@pytest.mark.parametrize(
    "job, sql",
    SQL_EQUIVALENCE_CASES,
    ids=[job.__name__ for job, _ in SQL_EQUIVALENCE_CASES],
)
def test_results_do_not_depend_on_partitions_batches_or_join_strategy(
    spark, awkward_dir, scattered, job, sql
):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        coverage.top_colours_report,
        audit.folder_run_summary,
        runs.requested_top_colours,
        folders.folder_signature_colours,
        folders.folder_colour_outliers,
        colours.colour_prevalence,
        colours.colour_cooccurrence,
        colours.quantisation_sweep,
        colours.alpha_weighted_coverage,
        colours.approx_distinct_colours,
        colours.approx_heavy_colours,
        colours.sampled_colour_coverage,
        search.swatch_coverage,
    ],
)
def test_branching_plans_scan_images_once(spark, ordinary_dir, job):
    nodes = get_executed_plan_nodes(job(spark, ordinary_dir))
    assert (
        sum(
            bool(re.match(r"FileScan parquet \[[^\]]*(pixels|image_bytes)#", node))
            for node in nodes
        )
        == 1
    )
    assert not any(
        node.startswith(("CartesianProduct", "BroadcastNestedLoopJoin"))
        for node in nodes
    )


def test_filtering_on_decode_result_does_not_repeat_decoding(spark, ordinary_dir):
    assert (
        "".join(
            get_executed_plan_nodes(coverage.decoded_images(spark, ordinary_dir))
        ).count("chromatally_decode")
        == 1
    )


def test_files_are_decoded_and_counted_once_without_python_udfs(spark, ordinary_dir):
    plan = "".join(
        get_executed_plan_nodes(coverage.top_colours_report(spark, ordinary_dir))
    )
    assert plan.count("chromatally_count") == 1
    assert "Arrow" not in plan and "Python" not in plan


def test_repartitions_only_tables_with_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for name, row_group_size in [("one", cores), ("many", 1)]:
        pq.write_table(
            pa.table({"id": range(cores)}),
            tmp_path / name,
            row_group_size=row_group_size,
        )
    single_group_df, multi_group_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("one", "many")
    )
    assert repartition_if_needed(single_group_df).rdd.getNumPartitions() == cores
    assert repartition_if_needed(multi_group_df) is multi_group_df


def test_run_folder_filter_is_pushed_down(spark, ordinary_dir, capsys):
    runs.requested_top_colours(spark, ordinary_dir).explain("formatted")
    assert re.search(r"PushedFilters: .*In\(folder", capsys.readouterr().out)


def test_runs_select_same_rasters_above_folder_filter_limit(spark, data_dir):
    requests_df, images_df = (
        read_table(spark, data_dir, name) for name in ("run_requests", "rasters")
    )
    ids_df = spark.range(run_operators.MAX_FILTER_FOLDERS + 1)
    unmatched_df = ids_df.selectExpr(
        "-id - 1 AS run_id", "'/none/' || id AS input_path"
    )
    padded_df = requests_df.unionByName(unmatched_df, allowMissingColumns=True)
    assert_matches_sql(
        run_operators.compute_run_top_colours(padded_df, images_df),
        runs_sql.REQUESTED_TOP_COLOURS,
        data_dir,
    )
    resolved_dfs = map(run_operators._resolve, (requests_df, padded_df))
    expected_df, actual_df = (
        run_operators._select_requested_rasters(images_df, df) for df in resolved_dfs
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())


@pytest.mark.parametrize("job", [coverage.global_colours, coverage.top_colours_report])
def test_files_and_histograms_are_not_sorted_or_shuffled(spark, tmp_path, job):
    files = tables.make_edge_case_tables()["image_files"]
    cores = spark.sparkContext.defaultParallelism
    for partition in range(cores):
        tables.append_parquet_file(
            tmp_path, "image_files", files[partition::cores] + files[:1]
        )
    shuffles_and_sorts = [
        node
        for node in get_executed_plan_nodes(job(spark, str(tmp_path)))
        if node.startswith(("Exchange", "Sort"))
    ]
    assert shuffles_and_sorts and not any(
        "image_path" in node for node in shuffles_and_sorts
    )
    baseline_dir = tables.write_tables(tmp_path / "small", image_files=files)
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(
        job(spark, baseline_dir).collect()
    )


@pytest.mark.parametrize(
    "job", [rasters.nested_colour_results, folders.folder_colour_coverage]
)
def test_single_pass_raster_histograms_are_not_sorted_or_shuffled(
    spark, ordinary_dir, job
):
    nodes = get_executed_plan_nodes(job(spark, ordinary_dir))
    assert sum(node.startswith("MapInArrow") for node in nodes) == 1
    assert not any(
        "image_path" in node for node in nodes if node.startswith(("Exchange", "Sort"))
    )


def test_path_list_job_decodes_each_file_once_using_all_cores(
    spark, ordinary_dir, monkeypatch
):
    decoded = []
    original_analyse = coverage.analyse_found

    def analyse_spy(files, **options):
        decoded.extend(files.selectExpr("image_path", "spark_partition_id()").collect())
        return original_analyse(files, **options)

    monkeypatch.setattr(coverage, "analyse_found", analyse_spy)
    statuses = coverage.path_list_job(spark, ordinary_dir).collect()
    expected_paths = {row.image_path for row in statuses if row.status != "missing"}
    paths, partition_ids = zip(*decoded)
    assert sorted(paths) == sorted(expected_paths)
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


def test_large_directory_file_metadata_is_read_in_parallel(spark, tmp_path):
    for size in range(400):
        (tmp_path / f"{size}.jpg").write_bytes(bytes(size))
    listing_df = coverage.find_files(spark, str(tmp_path))
    sizes, partition_ids = zip(
        *listing_df.selectExpr("byte_length", "spark_partition_id()").collect()
    )
    assert sorted(sizes) == list(range(400))
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


def test_listing_does_not_read_content(spark, ordinary_dir):
    assert "image_bytes" not in "".join(
        get_executed_plan_nodes(runs.run_input_check(spark, ordinary_dir))
    )


@pytest.mark.parametrize(
    "job",
    [search.search_by_colour, search.search_by_example, folders.folder_colour_outliers],
)
def test_top_n_limit_is_applied_before_shuffle(spark, ordinary_dir, job):
    assert any(
        re.match("WindowGroupLimit .* Partial", node)
        for node in get_executed_plan_nodes(job(spark, ordinary_dir))
    )


@pytest.mark.parametrize(
    "operator, sql",
    [
        (swatches.chart_coverage, search_sql.SWATCH_COVERAGE),
        (swatches.best_covered_images, search_sql.SEARCH_BY_COLOUR),
    ],
    ids=["coverage", "search"],
)
def test_operators_match_sql_with_many_swatches(spark, tmp_path, operator, sql):
    swatch_rows = [
        {"swatch_id": n, "chart": str(n % 2), "colour": f"#{n * 55_907 % 2**24:06x}"}
        for n in range(300)
    ]
    data_dir = tables.write_tables(
        tmp_path,
        rasters=tables.make_edge_case_tables()["rasters"],
        swatches=swatch_rows,
    )
    result_df = operator(
        read_table(spark, data_dir, "rasters"), read_table(spark, data_dir, "swatches")
    )
    assert_matches_sql(result_df, sql, data_dir)


@pytest.mark.parametrize("fits", [False, True])
def test_removes_duplicates_with_and_without_broadcast(
    spark, awkward_dir, request, fits
):
    if not fits:
        request.getfixturevalue("scattered")
    deduplicated_df = deduplicate_by_path(read_table(spark, awkward_dir, "rasters"))
    assert (
        any(
            node.startswith("Exchange")
            for node in get_executed_plan_nodes(deduplicated_df)
        )
        != fits
    )
    assert_matches_sql(deduplicated_df, "SELECT DISTINCT * FROM rasters", awkward_dir)


def test_every_raster_is_accepted_or_quarantined_once(spark, awkward_dir, tmp_path):
    rasters.raster_quarantine(spark, awkward_dir, str(tmp_path))
    accepted = spark.read.parquet(
        str(tmp_path / "rasters" / "verdict=accepted")
    ).collect()
    assert sorted(row.image_path for row in accepted) == sorted(
        tables.load_images(awkward_dir)
    )


def test_outliers_are_unchanged_when_folders_are_sharded(spark, ordinary_dir):
    images_df = rasters.load_archive_histograms(spark, ordinary_dir, "folder")
    result_df = folder_operators.find_colour_outliers(images_df, rows_per_shard=4)
    assert_matches_sql(result_df, folders_sql.FOLDER_COLOUR_OUTLIERS, ordinary_dir)


def test_outliers_are_exact_when_products_would_overflow(spark):
    size = 2**31 - 1
    rows = [
        (f"/a/{9 - delta}", "/a", size, {0: size - delta, 16 * delta: delta})
        for delta in range(1, 9)
    ]
    images_df = spark.createDataFrame(
        rows,
        "image_path string, folder string, total_pixels int, histogram map<int,int>",
    )
    outliers = sorted(folder_operators.find_colour_outliers(images_df).collect())
    assert [row.image_path for row in outliers] == ["/a/1", "/a/2", "/a/3"]


def test_salted_join_spreads_hot_key_across_partitions(spark, scattered):
    skewed_df = spark.range(3000).selectExpr("IF(id < 2000, 0, id) AS name", "id")
    lookup_df = skewed_df.groupBy("name").count()
    joined_df = joins.join_salted(
        skewed_df, lookup_df, "name", "count", "id", rows_per_shard=50
    )
    row_partitions = joined_df.selectExpr(
        "name", "id", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(row_partitions.id) == list(range(3000))
    assert row_partitions.task.value_counts().max() < 1000


def test_lookup_join_avoids_skew_when_too_large_to_broadcast(spark, scattered):
    skewed_df = spark.range(3000).selectExpr("IF(id < 2000, 0, id) AS name", "id")
    joined_df = joins.join_lookup(
        skewed_df,
        spark.range(6000).selectExpr("id div 2 AS name"),
        "name",
        spread_by="id",
    )
    row_partitions = joined_df.selectExpr(
        "id", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(row_partitions.id) == sorted([*range(3000)] * 2)
    assert row_partitions.task.value_counts().max() < 2000


@pytest.mark.parametrize("words, most", [(1, 10_000), (200, 1300), (1 << 22, 1000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most):
    filtered_df = joins.apply_bloom_filter(
        spark.range(10_000), spark.range(0, 10_000, 10), "id", words
    )
    retained_ids = {row.id for row in filtered_df.collect()}
    assert retained_ids >= set(range(0, 10_000, 10))
    assert len(retained_ids) <= most


@pytest.mark.parametrize("limit", ["0", "50"])
def test_path_list_job_excludes_bloom_filter_false_positives(spark, awkward_dir, limit):
    expected = sorted(coverage.path_list_job(spark, awkward_dir).collect())
    with default_settings(spark, {joins.BROADCAST_LIMIT_KEY: limit}):
        assert sorted(coverage.path_list_job(spark, awkward_dir).collect()) == expected


def test_running_values_carry_across_partitions_of_skewed_group(spark, scattered):
    skewed_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, id % 20, 7) AS name", "-id AS turn", "id % 5 AS amount"
    )
    partitioned_df = range_partition(skewed_df, ["turn"], by=["name"])
    assert partitioned_df.where("name = 7").select("slice").distinct().count() > 4
    actual_df = with_running_values(
        partitioned_df, ["turn"], {"so_far": "amount"}, ["name"], {"next_turn": "turn"}
    )
    over_clause = "OVER (PARTITION BY name ORDER BY turn)"
    expected_df = skewed_df.selectExpr(
        "*", f"sum(amount) {over_clause}", f"lead(turn) {over_clause}"
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
