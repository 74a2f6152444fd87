"""Tests for the row-level helpers against Python's string formatting, fractions, glob matching and dates."""

import datetime
import fnmatch
import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chromatally.functions import colour, paths, shares, times
from chromatally.functions.pixels import Tally


def evaluate(spark, columns, *expressions):
    aliased = (
        expression.alias(str(index)) for index, expression in enumerate(expressions)
    )
    result = spark.createDataFrame(pa.table(columns)).select(*aliased).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns)))


def test_colours_are_formatted_and_quantised(spark):
    quantised_hex = colour.hex_colour(colour.quantise("colour"))
    column = {"colour": [0, 0x010A0F, 0x8B4513, 0xFFFFFF]}
    assert evaluate(
        spark, column, colour.hex_colour(), colour.format_rgb(), quantised_hex
    ) == [
        ("#000000", "(0,0,0)", "#000000"),
        ("#010a0f", "(1,10,15)", "#000000"),
        ("#8b4513", "(139,69,19)", "#804010"),
        ("#ffffff", "(255,255,255)", "#f0f0f0"),
    ]


def test_parse_colour_accepts_only_six_digit_hex_codes(spark):
    texts = [
        "#8b4513",
        "#8B4513",
        "#8b4513\n",
        " #8b4513",
        "#8b451",
        "8b4513",
        "#8b451g",
        None,
    ]
    parsed = evaluate(spark, {"text": texts}, colour.parse_colour("text"))
    assert parsed == [(0x8B4513,)] * 2 + [(None,)] * 6


@pytest.mark.parametrize("step", [0, 3, 256, -16])
def test_quantisation_mask_rejects_invalid_step(step):
    with pytest.raises(ValueError, match="power of two"):
        colour.quantisation_mask(step)


def test_format_percentage_matches_python_formatting(spark):
    boundaries = [i / 20 for i in range(2001)]
    values = (
        boundaries
        + [
            math.nextafter(boundary, direction)
            for boundary in boundaries
            for direction in (0, 200)
        ]
        + [1e-9, 100 / 3]
    )
    formatted = evaluate(spark, {"value": values}, shares.format_percentage("value"))
    assert formatted == [(f"{value:.1f}%",) for value in values]


@pytest.mark.parametrize("bits", [31, 62, 84])
def test_fraction_sort_keys_preserve_order_beyond_double_precision(spark, bits):
    max_value = 2**bits - 1
    pairs = [(max_value - offset - 1, max_value - offset) for offset in range(6)] + [
        (1, max_value),
        (1, max_value - 1),
    ]
    pairs += [
        (0, 5),
        (7, 7),
        (1, 3),
        (max_value // 3, max_value // 3 * 3),
        (max_value // 3, max_value // 3 * 3 - 1),
    ]
    dtype = pa.int64() if bits < 63 else pa.decimal128(31)
    columns = {name: pa.array(values, dtype) for name, values in zip("ab", zip(*pairs))}
    sort_keys = dict(
        zip(pairs, evaluate(spark, columns, *shares.fraction_sort_keys("a", "b", bits)))
    )
    assert sorted(pairs, key=sort_keys.get) == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )
    assert sort_keys[1, 3] == sort_keys[max_value // 3, max_value // 3 * 3]


def test_shell_pattern_regex_matches_fnmatch(spark):
    rng = random.Random(1)
    tokens = [*"**??[[]]!-^&\\.ab+(é😀\n'", "[a-c]", "[!a]", "[c-a]", "[]]", "[!]a]"]
    patterns = [
        "".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(30_000)
    ]
    names = [
        "".join(rng.choices("aab.[]!-^&\\+é😀\n", k=rng.randint(0, 3)))
        for _ in patterns
    ]
    columns = {
        "name": names,
        "regex": [paths.shell_pattern_regex(pattern) for pattern in patterns],
    }
    for name, pattern, (matched,) in zip(
        names, patterns, evaluate(spark, columns, F.rlike("name", "regex"))
    ):
        hidden = name.startswith(".") and not pattern.startswith(".")
        assert matched == (fnmatch.fnmatchcase(name, pattern) and not hidden), (
            name,
            pattern,
        )


def test_glob_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    assert evaluate(
        spark, {"name": ["a" * 250]}, paths.matches_any_glob("name", "*a" * 30 + "*b")
    ) == [(False,)]


def test_custom_pattern_overrides_only_default_pattern(spark):
    names = [
        "/d/a.jpg",
        "/d/a.png",
        "/d/it's.tif",
        "/d/.a.png",
        "/d/a.PNG",
        "/d.png/a",
        "_a.bmp",
    ]
    listed = evaluate(
        spark, {"image_path": names}, paths.is_listed(), paths.is_listed("*'s.t?f")
    )
    assert [
        name for name, (matches_default, _) in zip(names, listed) if matches_default
    ] == ["/d/a.jpg", "/d/a.png", "_a.bmp"]
    assert [
        name for name, (_, matches_custom) in zip(names, listed) if matches_custom
    ] == ["/d/a.png", "/d/it's.tif", "_a.bmp"]


def test_ancestor_directories_are_not_normalised(spark):
    actual = evaluate(
        spark,
        {"folder": ["/a/b", "a/", "//a", "/", ""]},
        paths.ancestor_directories("folder"),
    )
    assert actual == [
        (["/a", "/a/b"],),
        (["a", "a/"],),
        (["/", "//a"],),
        (["/"],),
        ([""],),
    ]


def test_day_and_week_boundaries_use_utc(spark):
    timestamps = [
        "2025-03-02T23:59:59.999999+00:00",
        "2025-03-03T00:00:00+00:00",
        "1969-12-31T23:00:00+00:00",
    ]
    column = {"moment": list(map(datetime.datetime.fromisoformat, timestamps))}
    actual = evaluate(
        spark,
        column,
        times.utc_day("moment").cast("string"),
        times.utc_week_start("moment").cast("string"),
    )
    assert actual == [
        ("2025-03-02", "2025-02-24"),
        ("2025-03-03", "2025-03-03"),
        ("1969-12-31", "1969-12-29"),
    ]


def test_tally_counts_per_image_and_supports_sliced_arrays():
    tally = Tally.of(np.array([5, 3, 5, 5, 9, 9]), np.array([0, 3, 3, 5, 6]))
    assert tally.to_arrow().to_pylist() == [
        [(3, 1), (5, 2)],
        [],
        [(5, 1), (9, 1)],
        [(9, 1)],
    ]
    assert Tally.from_arrow(tally.to_arrow().slice(2, 1)).to_arrow().to_pylist() == [
        [(5, 1), (9, 1)]
    ]
