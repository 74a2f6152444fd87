"""Build and load small input tables. All rows, including the corrupt ones, are synthetic test data."""

import datetime
import functools
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from chromatally.sources.tables import SCHEMAS
from tests.support import decoders, encoders

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<struct<colour:string,height_share:double>>": pa.list_(
        pa.struct({"colour": pa.string(), "height_share": pa.float64()})
    ),
}

# A Monday.
BASE_TIMESTAMP = datetime.datetime(2025, 3, 3, tzinfo=datetime.timezone.utc)

RED = 0xFF0000
GREEN = 0x00FF00
BLUE = 0x0000FF
WHITE = 0xFFFFFF
BLACK = 0x000000


def timestamp_after(**duration):
    return BASE_TIMESTAMP + datetime.timedelta(**duration)


def pixels(grid, n_channels=3, alpha=255):
    """Return the raster columns for a matrix of packed colours. Single-channel rasters use blue as the grey level."""
    grid = np.asarray(grid)
    bgra = np.stack(
        [grid & 255, grid >> 8 & 255, grid >> 16, np.broadcast_to(alpha, grid.shape)],
        axis=-1,
    )
    data = bgra[..., :n_channels].astype(np.uint8).tobytes()
    return {
        "height": grid.shape[0],
        "width": grid.shape[1],
        "n_channels": n_channels,
        "pixels": data,
    }


def make_path_fields(path):
    return {"image_path": path, "folder": path.rpartition("/")[0]}


def make_raster_row(path, grid, captured_at=BASE_TIMESTAMP, **pixel_options):
    return {
        **make_path_fields(path),
        "captured_at": captured_at,
        **pixels(grid, **pixel_options),
    }


def make_event_row(event_id, path, timestamp, grid=None, **changes):
    """Build a put event for ``grid``, or a delete event if ``grid`` is None."""
    payload = (
        {"event_type": "delete"}
        if grid is None
        else {"event_type": "put", **pixels(grid)}
    )
    return {
        "event_id": event_id,
        **make_path_fields(path),
        "event_time": timestamp,
        "received_at": timestamp,
        **payload,
        **changes,
    }


def make_image_file_row(path, content, modified_at=BASE_TIMESTAMP):
    return {
        **make_path_fields(path),
        "modified_at": modified_at,
        "byte_length": len(content or b""),
        "image_bytes": content,
    }


def png_of(grid):
    return encoders.encode_png(unpack_rgb(np.asarray(grid)))


def unpack_rgb(colours):
    return np.stack([colours >> 16, colours >> 8 & 255, colours & 255], axis=-1)


def pack_rgb(rgb):
    return np.asarray(rgb, int) @ [65536, 256, 1]


def histogram(grid, mask=0xF0F0F0):
    return Counter((np.ravel(grid) & mask).tolist())


def append_parquet_file(data_dir, name, rows):
    """Append ``rows`` to a table as a new Parquet file."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in map(str.split, SCHEMAS[name].split(", "))
        }
    )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write each input table as three Parquet files. Tables not provided are written empty."""
    for name in SCHEMAS:
        for part in range(3):
            append_parquet_file(data_dir, name, tables.get(name, [])[part::3])
    return str(data_dir)


def load_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


@functools.cache
def load_images(data_dir):
    """Return each valid raster as a matrix of packed colours, keyed by path."""
    images = {}
    for row in load_table(data_dir, "rasters").to_pylist():
        shape = [row[name] or 0 for name in ("height", "width", "n_channels")]
        if (
            min(shape) > 0
            and shape[2] in (1, 3, 4)
            and len(row["pixels"] or b"") == shape[0] * shape[1] * shape[2]
        ):
            samples = np.frombuffer(row["pixels"], np.uint8).reshape(shape)
            images[row["image_path"]] = pack_rgb(
                samples[..., [2, 1, 0] if shape[2] > 1 else [0, 0, 0]]
            )
    return images


@functools.cache
def load_files(data_dir):
    """Return deduplicated files keyed by path, with a ``listed`` flag, decode ``outcome`` and RGB ``levels``."""
    files = {}
    for row in load_table(data_dir, "image_files").to_pylist():
        name = row["image_path"].rpartition("/")[2]
        is_listed = name.endswith(
            (".jpg", ".jpeg", ".png", ".gif", ".bmp")
        ) and not name.startswith(".")
        outcome, rgb = decoders.decode(row["image_bytes"])
        files[row["image_path"]] = {
            **row,
            "listed": is_listed,
            "outcome": outcome,
            "levels": rgb,
        }
    return files


def load_listed_files(data_dir):
    return {path: file for path, file in load_files(data_dir).items() if file["listed"]}


def count_pixels(file):
    return None if file["levels"] is None else file["levels"].size // 3


INVALID_RASTER_OVERRIDES = [
    {"height": None},
    {"pixels": None},
    {"n_channels": None},
    {"height": -1, "width": -1, "n_channels": -1, "pixels": b""},
    {"width": 0, "pixels": b""},
    {"height": -2, "width": -1},
    {"n_channels": 2, "pixels": bytes(4)},
    {"pixels": bytes(5)},
    {"pixels": bytes(7)},
    {"height": 2**16, "width": 2**16, "n_channels": 1, "pixels": b""},
    {"height": 2**31 - 1, "width": 2**31 - 1, "n_channels": 4},
]

_FOLDERS = ["/a", "/a", "/a/b", "/a/b/c d", "/A", "/a/", "//x", "", "rel/試料"]
_FILENAME_TEMPLATES = ["{}.jpg", "{}.png", "_{}.gif", ".{}.png", "{}.JPG", "é[{}].bmp"]
_FILENAME_TEMPLATES += ["😀{}", "{}.png ", "a\n{}.jpeg", "50%20#{}.jpg"]

# A small palette makes ties likely. Several colours lie on quantisation bin, hue sector or swatch tolerance boundaries.
_SAMPLE_COLOURS = [
    BLACK,
    WHITE,
    RED,
    GREEN,
    BLUE,
    0x0F0F0F,
    0x101010,
    0x111111,
    0x100000,
    0xFE7F00,
    0xFF0001,
    0xF0F000,
]


def _make_paths(count):
    return [
        f"{_FOLDERS[i % len(_FOLDERS)]}/{_FILENAME_TEMPLATES[i % len(_FILENAME_TEMPLATES)].format(i)}"
        for i in range(count)
    ]


def _make_random_grid(rng):
    palette = rng.choice(_SAMPLE_COLOURS, rng.integers(1, 5))
    return rng.choice(palette, rng.integers(1, 6, size=2))


def _make_edge_case_rasters(rng):
    timestamps = [
        None,
        BASE_TIMESTAMP,
        timestamp_after(microseconds=-1),
        timestamp_after(days=6, hours=23),
        timestamp_after(days=7),
        timestamp_after(days=30),
    ]
    rows = []
    for i, path in enumerate(_make_paths(70)):
        grid = _make_random_grid(rng)
        pixel_options = {
            "n_channels": [3, 4, 1, 3][i % 4],
            "alpha": rng.choice([0, 7, 255], grid.shape),
        }
        rows.append(
            make_raster_row(
                path, grid, timestamps[rng.integers(len(timestamps))], **pixel_options
            )
        )
    rows.append(
        make_raster_row(
            "/alone/noise.png",
            rng.integers(2**24, size=(9, 11)),
            timestamp_after(days=-30_000),
        )
    )
    rows.append(make_raster_row("/pair/clear.png", [[0x123456]], n_channels=4, alpha=0))
    rows.append(make_raster_row("/pair/other.png", [[0x654321]]))
    rows += [
        make_raster_row(f"/twins/{height}.png", [[RED, BLUE]] * height)
        for height in range(1, 14)
    ]
    rows += [
        {**make_raster_row(f"/bad/{i}.png", [[RED, RED]]), **overrides}
        for i, overrides in enumerate(INVALID_RASTER_OVERRIDES)
    ]
    return rows + rows[-3:] + [rows[1]] * 50


def _make_edge_case_events(rng):
    paths = _make_paths(90)[45:] + ["/live/now.png"] * 25
    rows = []
    for event_index in rng.permutation(120).tolist():
        event_time = timestamp_after(
            minutes=30 * int(rng.integers(40)),
            microseconds=int(rng.choice([0, 0, 1, -1])),
        )
        delay = datetime.timedelta(
            hours=int(rng.choice([0, 1, 1, 70, -1])), microseconds=event_index % 2
        )
        grid = _make_random_grid(rng) if event_index % 4 else None
        rows.append(
            make_event_row(
                event_index - 5,
                paths[rng.integers(len(paths))],
                event_time,
                grid,
                received_at=event_time + delay,
            )
        )
    rows += [
        make_event_row(200, "/pair/clear.png", BASE_TIMESTAMP),
        make_event_row(
            201, "/pair/other.png", BASE_TIMESTAMP, [[RED]], folder="/moved"
        ),
    ]
    rows += [
        make_event_row(202, "/nowhere/x.png", BASE_TIMESTAMP),
        make_event_row(
            203, "/twins/1.png", BASE_TIMESTAMP, [[RED]], event_type="delete"
        ),
    ]
    invalid_overrides = [
        *INVALID_RASTER_OVERRIDES,
        {"event_type": "PUT"},
        {"event_type": None},
        {"event_type": "put "},
        {"event_time": None},
    ]
    rows += [
        make_event_row(
            300 + i, "/twins/2.png", timestamp_after(days=2), [[RED, RED]], **overrides
        )
        for i, overrides in enumerate(invalid_overrides)
    ]
    return rows + rows[::7] + [rows[3]] * 60


def _make_edge_case_files(rng):
    palette = rng.integers(256, size=(128, 3))
    writers = [
        png_of,
        lambda grid: encoders.encode_bmp(unpack_rgb(grid)),
        lambda grid: encoders.encode_gif([grid % 128], palette, interlaced=True),
    ]
    rows = [
        make_image_file_row(
            path, writers[i % 3](_make_random_grid(rng)), timestamp_after(days=-i)
        )
        for i, path in enumerate(_make_paths(130))
    ]
    valid_png = png_of(rng.integers(2**24, size=(6, 6)))
    invalid_contents = [
        None,
        b"",
        b"BM",
        b"GIF89a",
        b"\xff\xd8\xff",
        b"GIF88a",
        valid_png[:20],
        valid_png[:90],
        valid_png + b"tail",
    ]
    invalid_contents.append(encoders.encode_png([[[4660]]], depth=16))
    rows += [
        make_image_file_row(f"/bad/{file_index}.jpg", content)
        for file_index, content in enumerate(invalid_contents)
    ]
    rows += [
        make_image_file_row("/notes/readme.txt", b"text"),
        make_image_file_row("/notes/.png", valid_png),
        make_image_file_row("/lost/a.png", b""),
    ]
    return rows + rows[-6:] + [rows[1]] * 70


def _make_edge_case_recipes():
    red_band, dark_red_band = {"colour": "#FF0000", "height_share": 0.29}, {
        "colour": "#f10f00",
        "height_share": 0.9,
    }
    specs = [
        (3, 100, [red_band, dark_red_band, red_band]),
        (None, 2, None),
        (2, None, [red_band]),
        (1, 1, [red_band, red_band]),
        (10_000, 1, [dark_red_band]),
    ]
    specs += [
        (5, 7, [{**red_band, "height_share": share}, dark_red_band])
        for share in (0, 1, 1.01, -0.1, float("nan"), None)
    ]
    specs += [
        (5, 7, [{**red_band, "colour": colour}])
        for colour in ("#FF0000\n", "#F00", "FF0000", "#GG0000", None)
    ]
    specs += [
        (0, 5, None),
        (5, 10_001, None),
        (2**31 - 1, 2**31 - 1, None),
        (5, 5, []),
        (5, 5, [red_band, None]),
    ]
    return [
        dict(zip(("recipe_id", "width", "height", "bands"), (i - 2, *spec)))
        for i, spec in enumerate(specs)
    ]


def _make_edge_case_requests():
    patterns = [
        None,
        "*",
        ".*",
        "",
        "??",
        "???",
        "[!0-4]*",
        "*[[]*",
        "*.JPG",
        "*%20#*",
        "a?[1-5]*",
        "*.png ",
    ]
    folders = [
        "/a",
        "/a//",
        "/a/b/",
        "/",
        "",
        "rel/試料",
        "/missing",
        "/twins",
        "/alone",
        "/bad",
        "/a/*",
    ]
    return [
        {
            "run_id": run_id,
            "input_path": folders[run_id % len(folders)],
            "output_path": [None, "", "/out"][run_id % 3],
            "top_colours": [None, 2, 500, 0, 3, -1, 1][run_id % 7],
            "reduce_colours": [None, False, True, False, False][run_id % 5],
            "file_pattern": patterns[run_id % len(patterns)],
        }
        for run_id in range(66)
    ]


def make_edge_case_tables():
    """Build input tables covering ties, boundary values, unusual paths, invalid rows and heavy duplication."""
    rng = np.random.default_rng(7)
    chart_colours = [
        ("one", "#000000"),
        ("one", "#202020"),
        ("one", "#ff0000"),
        ("one", "#FF0000"),
        ("two", "#EFEFEF"),
    ]
    chart_colours += [
        ("two", "#0000f5"),
        (None, "#00ff00"),
        ("", "#00ff00"),
        ("bad", None),
        ("bad", "#00ff00\n"),
    ]
    listed_paths = [
        *_make_paths(20),
        None,
        "/gone.png",
        "/A/0.jpg",
        "/bad/0.jpg",
        "/bad/7.jpg",
        "/notes/.png",
    ]
    return {
        "rasters": _make_edge_case_rasters(rng),
        "raster_events": _make_edge_case_events(rng),
        "image_files": _make_edge_case_files(rng),
        "band_recipes": _make_edge_case_recipes(),
        "run_requests": _make_edge_case_requests(),
        "path_lists": [
            {"batch_id": i % 4, "image_path": path}
            for i, path in enumerate(listed_paths * 3)
        ],
        "swatches": [
            {
                "swatch_id": 2**40 - i,
                "chart": chart,
                "swatch_name": f"shade {i}" if i % 3 else None,
                "colour": colour,
            }
            for i, (chart, colour) in enumerate(chart_colours)
        ],
        "probe_rasters": [
            {"probe_id": 1, **pixels([[RED, BLUE]])},
            {"probe_id": 2, **pixels([[0x0F, 0x10, 0xFF]], n_channels=1)},
            {"probe_id": 3, **pixels([[0x7799BB]])},
            {"probe_id": 4, **pixels([[RED]]), "width": 2},
        ],
        "variety_labels": [
            {
                "label_id": i - 10,
                "image_path": path,
                "variety": ["oat", "OAT", "rye", None, ""][rng.integers(5)],
            }
            for i, path in enumerate(_make_paths(80)[10:] + _make_paths(50))
        ],
    }
