"""Slow, independent reference decoders used to validate the JVM image decoders.

They raise as soon as a pixel of the first frame is missing. JPEG is decoded in floating point with linearly
interpolated chroma.
"""

import itertools
import re
import struct
import zlib

import numpy as np

from tests.support.encoders import ADAM7_PASSES, PNG_SIGNATURE, gif_row_order


def decode(content):
    """Return the format label and a height × width × RGB array, or the failure reason and None.

    The format label is derived from the decoder's function name.
    """
    if not content:
        return "unreadable" if content is None else "empty", None
    if content.startswith(PNG_SIGNATURE) and content[24:25] == b"\x10":
        return "unsupported", None
    signatures = {
        _jpeg: b"\xff\xd8\xff",
        _png: PNG_SIGNATURE,
        _gif: (b"GIF87a", b"GIF89a"),
        _bmp: b"BM",
    }
    for decoder, signature in signatures.items():
        if content.startswith(signature):
            try:
                return decoder.__name__.lstrip("_"), decoder(content)
            except (LookupError, ValueError, struct.error, zlib.error):
                return "damaged", None
    return "unknown_format", None


def _bmp(content):
    pixel_offset, _, width, height, _, bits_per_pixel = struct.unpack_from(
        "<IIiiHH", content, 10
    )
    row_bytes = width * bits_per_pixel // 8
    rows = [
        np.frombuffer(
            content,
            np.uint8,
            row_bytes,
            pixel_offset + row * (row_bytes + -row_bytes % 4),
        )
        for row in range(abs(height))
    ]
    samples = np.array(rows[:: -1 if height > 0 else 1]).reshape(abs(height), width, -1)
    if bits_per_pixel == 8:
        samples = np.frombuffer(content[54:pixel_offset], np.uint8).reshape(-1, 4)[
            samples[..., 0]
        ]
    return samples[..., 2::-1]


def _png(content):
    chunks, offset = {}, 8
    while offset + 8 <= len(content) and b"IEND" not in chunks:
        length, type_code = struct.unpack_from(">I4s", content, offset)
        chunks[type_code] = (
            chunks.get(type_code, b"") + content[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, depth, type_code, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    n_channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[type_code]
    data = zlib.decompressobj().decompress(chunks[b"IDAT"])
    offset = 0
    samples = np.zeros((height, width, n_channels), int)
    for top, left, row_step, col_step in ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]:
        prev_scanline = itertools.repeat(0)
        for row in samples[top::row_step, left::col_step] if left < width else []:
            size = (row.size * depth + 7) // 8
            scanline = np.frombuffer(data, np.uint8, size, offset + 1).tolist()
            prev_scanline = _unfilter_scanline(
                data[offset],
                scanline,
                list(itertools.islice(prev_scanline, size)),
                max(n_channels * depth // 8, 1),
            )
            bits = np.unpackbits(np.array(prev_scanline, np.uint8))[
                : row.size * depth
            ].reshape(-1, n_channels, depth)
            row[:] = bits @ (1 << np.arange(depth))[::-1]
            offset += size + 1
    if type_code == 3:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    return (
        samples[..., [0, 1, 2] if n_channels > 2 else [0, 0, 0]] * 255 // (2**depth - 1)
    )


def _unfilter_scanline(filter_type, scanline, prev_scanline, bytes_per_pixel):
    for i, up in enumerate(prev_scanline):
        left, upper_left = (
            (scanline[i - bytes_per_pixel], prev_scanline[i - bytes_per_pixel])
            if i >= bytes_per_pixel
            else (0, 0)
        )
        paeth = min(
            [left, up, upper_left],
            key=lambda value: abs(left + up - upper_left - value),
        )
        scanline[i] = (
            scanline[i] + [0, left, up, (left + up) // 2, paeth][filter_type]
        ) % 256
    return scanline


def _gif(content):
    def read_palette(offset, flags):
        size = 3 * 2 ** (flags % 8 + 1) if flags >= 128 else 0
        return content[offset : offset + size], offset + size

    def read_sub_blocks(offset):
        data = b""
        while offset < len(content) and content[offset]:
            data += content[offset + 1 : offset + 1 + content[offset]]
            offset += content[offset] + 1
        return data, offset + 1

    global_palette, offset = read_palette(13, content[10])
    while content[offset] == ord("!"):
        offset = read_sub_blocks(offset + 2)[1]
    width, height, flags = struct.unpack_from("<HHB", content, offset + 5)
    local_palette, offset = read_palette(offset + 10, flags)
    indexes = np.reshape(
        _decompress_lzw(
            read_sub_blocks(offset + 1)[0], content[offset], width * height
        ),
        (height, width),
    )
    if flags & 0x40:
        indexes = indexes[np.argsort(gif_row_order(height))]
    return np.frombuffer(local_palette or global_palette, np.uint8).reshape(-1, 3)[
        indexes
    ]


def _decompress_lzw(data, min_code_size, pixel_count):
    bits = int.from_bytes(data, "little")
    remaining_bits = 8 * len(data)
    initial_table = [[index] for index in range(2**min_code_size)] + [[], []]
    code_table = list(initial_table)
    previous = []
    indexes = []
    while len(indexes) < pixel_count:
        size = min(len(code_table).bit_length(), 12)
        code = bits % 2**size
        bits = bits >> size
        remaining_bits = remaining_bits - size
        if remaining_bits < 0 or code == 2**min_code_size + 1:
            raise ValueError("the pixels end early")
        if code == 2**min_code_size:
            code_table, previous = list(initial_table), []
            continue
        if previous:
            code_table.append(
                previous
                + (previous if code == len(code_table) else code_table[code])[:1]
            )
        previous = code_table[code]
        indexes += previous
    return indexes[:pixel_count]


_ZIGZAG_ORDER = sorted(
    range(64), key=lambda i: (i // 8 + i % 8, i // 8 if (i // 8 + i % 8) % 2 else i % 8)
)
_DCT_BASIS = (
    np.cos(np.outer(np.arange(8), 2 * np.arange(8) + 1) * np.pi / 16)
    * np.c_[[0.5**1.5] + [0.5] * 7]
)


class _BitReader:
    def __init__(self, data):
        self.text = "".join(f"{byte:08b}" for byte in data.replace(b"\xff\0", b"\xff"))
        self.at = 0

    def take(self, n_bits):
        self.at += n_bits
        if self.at > len(self.text):
            raise ValueError("the pixels end early")
        return self.text[self.at - n_bits : self.at]

    def symbol(self, huffman_table):
        code = ""
        while code not in huffman_table:
            code += self.take(1)
        return huffman_table[code]

    def signed(self, n_bits):
        bits = self.take(n_bits)
        return int(bits, 2) - (2**n_bits - 1) * (bits[0] == "0") if n_bits else 0


def _jpeg(content):
    segments, offset = {}, 2
    while 0xDA not in segments:
        _, marker, length = struct.unpack_from(">BBH", content, offset)
        segments[marker] = (
            segments.get(marker, b"") + content[offset + 4 : offset + 2 + length]
        )
        offset += length + 2
    quant_tables = {
        table[0]: table[1:]
        for table in np.frombuffer(segments[0xDB], np.uint8).reshape(-1, 65)
    }
    huffman_tables = _parse_huffman_tables(segments[0xC4])
    height, width = struct.unpack_from(">HH", segments[0xC0], 1)
    sampling_factors = [divmod(sampling, 16) for sampling in segments[0xC0][7::3]]
    max_h_factor, max_v_factor = map(max, zip(*sampling_factors))
    mcu_rows = -(-height // (8 * max_v_factor))
    mcu_cols = -(-width // (8 * max_h_factor))
    planes = [
        np.zeros((mcu_rows, v_factor, 8, mcu_cols, h_factor, 8))
        for h_factor, v_factor in sampling_factors
    ]
    restart_interval = (
        int.from_bytes(segments.get(0xDD, b""), "big") or mcu_rows * mcu_cols
    )
    entropy_segments = re.split(rb"\xff[^\x00]", content[offset:])

    for mcu in range(mcu_rows * mcu_cols):
        if mcu % restart_interval == 0:
            reader = _BitReader(entropy_segments[mcu // restart_interval])
            dc_predictors = [0] * len(planes)
        for component, (h_factor, v_factor) in enumerate(sampling_factors):
            dc_table_id, ac_table_id = divmod(segments[0xDA][2 + 2 * component], 16)
            for y, x in itertools.product(range(v_factor), range(h_factor)):
                dc_predictors[component] += reader.signed(
                    reader.symbol(huffman_tables[dc_table_id])
                )
                block = np.zeros(64)
                block[_ZIGZAG_ORDER] = _decode_block_coefficients(
                    reader, huffman_tables[16 + ac_table_id], dc_predictors[component]
                )
                block[_ZIGZAG_ORDER] *= quant_tables[segments[0xC0][8 + 3 * component]]
                samples = _DCT_BASIS.T @ block.reshape(8, 8) @ _DCT_BASIS
                planes[component][mcu // mcu_cols, y, :, mcu % mcu_cols, x] = np.clip(
                    samples + 128, 0, 255
                )

    upsampled = [
        _upsample_and_transpose(
            _upsample_and_transpose(
                plane.reshape(mcu_rows * v_factor * 8, -1),
                width,
                max_h_factor / h_factor,
            ),
            height,
            max_v_factor / v_factor,
        )
        for plane, (h_factor, v_factor) in zip(planes, sampling_factors)
    ]
    luma, cb, cr = (
        (upsampled[0], 0, 0)
        if len(upsampled) == 1
        else (upsampled[0], upsampled[1] - 128, upsampled[2] - 128)
    )
    rgb = [luma + 1.402 * cr, luma - 0.344136 * cb - 0.714136 * cr, luma + 1.772 * cb]
    return np.clip(np.stack(rgb, axis=-1), 0, 255)


def _parse_huffman_tables(data):
    tables = {}
    while data:
        end = 17 + sum(data[1:17])
        lengths = np.repeat(np.arange(1, 17), list(data[1:17]))
        padded_codes = np.cumsum(1 << (16 - lengths)) - (1 << (16 - lengths))
        tables[data[0]] = {
            f"{code:016b}"[:size]: symbol
            for code, size, symbol in zip(padded_codes, lengths, data[17:end])
        }
        data = data[end:]
    return tables


def _decode_block_coefficients(reader, ac_table, dc_coefficient):
    coefficients = [dc_coefficient]
    while len(coefficients) < 64 and (symbol := reader.symbol(ac_table)):
        coefficients += [0] * (symbol // 16) + [reader.signed(symbol % 16)]
    return coefficients + [0] * (64 - len(coefficients))


def _upsample_and_transpose(plane, size, factor):
    """Interpolate each row to ``size`` samples, and transpose."""
    source_size = int(np.ceil(size / factor))
    positions = (np.arange(size) + 0.5) / factor - 0.5
    return np.array(
        [
            np.interp(positions, np.arange(source_size), row[:source_size])
            for row in plane
        ]
    ).T
