"""Check jobs against hand-calculated results for a synthetic archive of four images totalling twenty pixels."""

from datetime import date
from math import log2

import pytest

from chromatally.plans import colours, folders, images, runs, search
from tests.support import tables
from tests.support.tables import (
    BLUE,
    GREEN,
    RED,
    WHITE,
    timestamp_after,
    make_raster_row,
)

R, G, B, W = "#f00000", "#00f000", "#0000f0", "#f0f0f0"
MONDAY, SUNDAY, NEXT_MONDAY, FORTNIGHT = (date(2025, 3, day) for day in (3, 9, 10, 17))

# Totals: 4 red, 4 green, 3 blue and 9 white pixels. Folder /a has 4 red, 3 blue and 9 white.
RASTERS = [
    make_raster_row(
        "/a/1.jpg",
        [[WHITE] * 3, [WHITE, RED, WHITE], [WHITE] * 3],
        timestamp_after(days=0),
    ),
    make_raster_row(
        "/a/2.png", [[RED, RED, BLUE, BLUE]], timestamp_after(days=6, hours=23)
    ),
    make_raster_row(
        "/a/3.png",
        [[RED, BLUE, WHITE]],
        timestamp_after(days=14),
        n_channels=4,
        alpha=[[0, 255, 0]],
    ),
    make_raster_row("/a/b/4.png", [[GREEN] * 4], timestamp_after(days=7)),
]

EXPECTED = {
    folders.hue_coverage: [
        ("/a", -1, 9, 56.25, 255),
        ("/a", 0, 4, 25, 255),
        ("/a", 240, 3, 18.75, 255),
        ("/a/b", 120, 4, 100, 255),
    ],
    folders.folder_colour_drift: [
        ("/a", MONDAY, 2, 13, None, None),
        ("/a", FORTNIGHT, 1, 3, MONDAY, 3 / 13 + 2 / 13 + 1 / 3),
        ("/a/b", NEXT_MONDAY, 1, 4, None, None),
    ],
    folders.folder_signature_colours: [
        ("/a", 1, B, 18.75, 15, 1.25),
        ("/a", 2, R, 25, 20, 1.25),
        ("/a", 3, W, 56.25, 45, 1.25),
        ("/a/b", 1, G, 100, 20, 5),
    ],
    folders.folder_tree_rollup: [
        ("/a", 4, 3, 20, 4, W, 45),
        ("/a/b", 1, 1, 4, 1, G, 100),
    ],
    folders.channel_histograms: [
        ("/a", "blue", 0, 4, 25),
        ("/a", "blue", 255, 12, 100),
        ("/a", "green", 0, 7, 43.75),
        ("/a", "green", 255, 9, 100),
        ("/a", "red", 0, 3, 18.75),
        ("/a", "red", 255, 13, 100),
        ("/a/b", "blue", 0, 4, 100),
        ("/a/b", "green", 255, 4, 100),
        ("/a/b", "red", 0, 4, 100),
    ],
    colours.daily_colour_trend: [
        (MONDAY, R, 1, 100 / 9, 100 / 9),
        (MONDAY, W, 8, 800 / 9, 800 / 9),
        (SUNDAY, B, 2, 50, 200 / 13),
        (SUNDAY, R, 2, 50, 300 / 13),
        (NEXT_MONDAY, G, 4, 100, 50),
        *((FORTNIGHT, colour, 1, 100 / 3, 100 / 3) for colour in (B, R, W)),
    ],
    colours.colour_prevalence: [
        (B, 2, 50, (50 + 100 / 3) / 4, 50, "/a/2.png"),
        (G, 1, 25, 25, 100, "/a/b/4.png"),
        (R, 3, 75, (100 / 9 + 50 + 100 / 3) / 4, 50, "/a/2.png"),
        (W, 2, 50, (800 / 9 + 100 / 3) / 4, 800 / 9, "/a/1.jpg"),
    ],
    colours.colour_cooccurrence: [
        (B, R, 2, 2, 3, 4 / 3),
        (B, W, 1, 2, 2, 1),
        (R, W, 2, 3, 2, 4 / 3),
    ],
    colours.alpha_weighted_coverage: [
        (B, 3, 15, 3 * 255, 300 / 18),
        (G, 4, 20, 4 * 255, 400 / 18),
        (R, 4, 20, 3 * 255, 300 / 18),
        (W, 9, 45, 8 * 255, 800 / 18),
    ],
    images.foreground_colours: [
        ("/a/1.jpg", W, 1, 100 / 9, R, 1),
        ("/a/2.png", B, 2, 50, R, 2),
        ("/a/3.png", B, 2, 200 / 3, R, 1),
        ("/a/b/4.png", G, 0, 0, None, 0),
    ],
    images.image_colour_summary: [
        ("/a/1.jpg", 9, 255, 255 * 8 / 9, 255 * 8 / 9, 2, 2, 2, log2(9) - 8 / 3),
        ("/a/2.png", 4, 127.5, 0, 127.5, 2, 2, 2, 1),
        ("/a/3.png", 3, 170, 85, 170, 3, 3, 3, log2(3)),
        ("/a/b/4.png", 4, 0, 255, 0, 1, 1, 1, 0),
    ],
    # Green and white are equidistant from red and blue; ties are broken by the lowest swatch_id.
    search.swatch_coverage: [(1, "inks", "blue", 16, 80), (2, "inks", "red", 4, 20)],
    search.search_by_colour: [
        (1, 1, "/a/2.png", 2, 50),
        (1, 2, "/a/3.png", 1, 100 / 3),
        (2, 1, "/a/2.png", 2, 50),
        (2, 2, "/a/3.png", 1, 100 / 3),
        (2, 3, "/a/1.jpg", 1, 100 / 9),
    ],
    # Run 2 excludes JPEGs, leaving 3 red, 3 blue and 1 white pixel. Run 4 has no images.
    runs.compare_run_colours: [
        (1, 2, 4 / 16 + 3 / 16 + 1 / 7, W, 900 / 16 - 100 / 7),
        (1, 3, 0, G, -100),
        (2, 3, 0, G, -100),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    inks = [(1, "blue", "#0000FF"), (2, "red", "#ff0000")]
    requests = [
        (1, "/a", None),
        (2, "/a/", "*.tif"),
        (3, "/a/b", None),
        (4, "/c", None),
    ]
    return tables.write_tables(
        tmp_path_factory.mktemp("small"),
        rasters=RASTERS + RASTERS[:1],
        swatches=[
            {"chart": "inks", **dict(zip(("swatch_id", "swatch_name", "colour"), ink))}
            for ink in inks
        ],
        run_requests=[
            dict(zip(("run_id", "input_path", "file_pattern"), request))
            for request in requests
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_results(spark, small_dir, job):
    assert sorted(map(tuple, job(spark, small_dir).collect())) == [
        pytest.approx(row) for row in EXPECTED[job]
    ]
