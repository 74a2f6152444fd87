"""Tests for test card rendering and the end-to-end CLI flow from cards to report."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from chromatally import cli
from chromatally.plans import cards, cards_sql
from tests.support import decoders, tables
from tests.support.commands import run
from tests.support.compare import run_sql

# Percentage of total pixels per quantised colour across the five noise-free sample cards.
SAMPLE_COVERAGE = {
    "#f0f0f0": 12,
    "#f00000": 10,
    **dict.fromkeys(["#000000", "#0000f0", "#00f000", "#f0a000"], 8),
    **dict.fromkeys(["#000080", "#008000", "#800000", "#808080", "#f0d000"], 6),
    **dict.fromkeys(["#404040", "#804010", "#f04000"], 4),
    **dict.fromkeys(["#80c0e0", "#f0f000"], 2),
}


def build_clean_cards(data_dir):
    bands = run_sql(cards_sql.BAND_LAYOUT, data_dir).to_pandas().sort_values("band")
    return {
        recipe_id: np.repeat(
            [int(hex_colour[1:], 16) for hex_colour in card.hex_colour],
            card.pixel_count,
        )
        for recipe_id, card in bands.groupby("recipe_id")
    }


def test_lossless_sample_cards_match_expected_coverage(spark, tmp_path, capsys):
    assert (
        run(
            spark,
            "sample-cards",
            tmp_path / "cards",
            "--format",
            "png",
            "--noise-percent",
            0,
        )
        == 0
    )
    capsys.readouterr()
    assert (
        run(
            spark,
            "analyse",
            tmp_path / "cards",
            tmp_path / "out",
            "--top-colours",
            3,
            "--list-images",
        )
        == 0
    )

    table = pq.read_table(tmp_path / "out" / "global_colours")
    assert table["hex_colour"].to_pylist() == list(SAMPLE_COVERAGE)
    assert table["total_pixel_count"].to_pylist() == [
        percentage * 24_000 for percentage in SAMPLE_COVERAGE.values()
    ]
    assert len(pq.read_table(tmp_path / "out" / "detailed_colours")) == 18
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [line[-1] for line in lines] == ["480000"] * 5 + [
        "coverage",
        "12.0%",
        "10.0%",
        "8.0%",
    ]
    assert lines[6] == ["1", "#f0f0f0", "(240,240,240)", "288000", "12.0%"]


def test_analyse_fails_without_images(spark, tmp_path):
    assert run(spark, "analyse", tmp_path) == 1


def test_quantisation_can_be_disabled():
    assert cli.parse_args(["analyse", "in"]).reduce_colours
    assert not cli.parse_args(["analyse", "in", "--no-reduce-colours"]).reduce_colours


def test_writes_one_valid_png_per_recipe(spark, awkward_dir, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        cards.render_band_images(spark, awkward_dir, str(tmp_path))
    assert "3 recipes (bad_size)" in caplog.text
    expected = build_clean_cards(awkward_dir)
    assert len(list(tmp_path.iterdir())) == len(expected)
    for recipe_id, colours in expected.items():
        file_format, rgb = decoders.decode(
            (tmp_path / f"image{recipe_id}.png").read_bytes()
        )
        assert file_format == "png"
        np.testing.assert_array_equal(tables.pack_rgb(rgb).ravel(), colours)


def test_noise_changes_about_one_percent_of_pixels(spark, data_dir):
    clean_cards = build_clean_cards(data_dir)
    noisy_cards = cards.noisy_band_images(spark, data_dir).collect()
    assert sorted(card.recipe_id for card in noisy_cards) == sorted(clean_cards)
    total_changed = 0
    for card in noisy_cards:
        colours = tables.pack_rgb(
            np.frombuffer(card.rgb_pixels, np.uint8).reshape(-1, 3)
        )
        changed_count = np.count_nonzero(colours != clean_cards[card.recipe_id])
        assert changed_count <= card.noise_draws == card.width * card.height // 100
        total_changed += changed_count
    assert total_changed >= 0.95 * sum(card.noise_draws for card in noisy_cards)


def test_noise_depends_only_on_seed(spark, awkward_dir, request):
    baseline = sorted(cards.noisy_band_images(spark, awkward_dir, seed=-5).collect())
    request.getfixturevalue("scattered")
    assert (
        sorted(cards.noisy_band_images(spark, awkward_dir, seed=-5).collect())
        == baseline
    )
    assert (
        sorted(cards.noisy_band_images(spark, awkward_dir, seed=6).collect())
        != baseline
    )


def test_jpeg_sample_cards_preserve_coverage_within_two_percentage_points(
    spark, tmp_path
):
    recipes = [
        recipe.asDict(recursive=True)
        for recipe in cards.build_sample_recipes(spark).collect()
    ]
    bands = cards.jpeg_band_check(
        spark, tables.write_tables(tmp_path, band_recipes=recipes)
    ).toPandas()
    assert len(bands) == 18
    np.testing.assert_allclose(bands.drawn_percentage, bands.ordered_percentage)
    assert bands.deviation.abs().max() < 2


def test_jpeg_band_check_measures_written_files(spark, awkward_dir, tmp_path):
    bands = cards.jpeg_band_check(spark, awkward_dir, str(tmp_path)).toPandas()
    decoded_rows = spark.read.load(str(tmp_path), "image").collect()
    images_by_name = {
        row.image.origin.rpartition("/")[2]: row.image for row in decoded_rows
    }
    assert set(bands.recipe_id) == set(build_clean_cards(awkward_dir))
    for recipe_id, card in bands.groupby("recipe_id"):
        rgb = np.frombuffer(
            images_by_name[f"image{recipe_id}.jpg"].data, np.uint8
        ).reshape(-1, 3)[:, ::-1]
        counts = tables.histogram(tables.pack_rgb(rgb))
        expected = [
            counts[int(hex_colour[1:], 16)] / len(rgb) * 100
            for hex_colour in card.hex_colour
        ]
        assert card.measured_percentage.tolist() == expected
        assert [
            card.drawn_percentage.sum(),
            card.nearest_percentage.sum(),
        ] == pytest.approx([100, 100])
