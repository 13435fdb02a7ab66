"""Baseline JPEG (JFIF) decoder for greyscale and colour. Corrupt files raise ``ValueError``."""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from itertools import cycle
from typing import NamedTuple

import numpy as np

from trainfeed.kernels.formats import UnsupportedImageError
from trainfeed.kernels.resample import resample, triangle

SIGNATURE = b"\xff\xd8\xff"

# JPEG markers: start of frame, Huffman tables, end of image, start of scan, quantisation tables,
# restart interval.
_SOF0 = 0xC0
_DHT = 0xC4
_EOI = 0xD9
_SOS = 0xDA
_DQT = 0xDB
_DRI = 0xDD
# Frame markers of non-baseline coding processes: extended, progressive, lossless, arithmetic.
_UNSUPPORTED_SOF_MARKERS = {
    0xC1,
    0xC2,
    0xC3,
    0xC5,
    0xC6,
    0xC7,
    0xC9,
    0xCA,
    0xCB,
    0xCD,
    0xCE,
    0xCF,
}
_MARKER_PATTERN = re.compile(rb"\xff+([^\x00\xff\xd0-\xd7])")
_RESTART_PATTERN = re.compile(rb"\xff+[\xd0-\xd7]")


class _Component(NamedTuple):
    across: int
    down: int
    quantiser: int


def decode(content: bytes) -> np.ndarray:
    """Decode to a ``(height, width, 3)`` RGB array, replicating greyscale across channels."""
    try:
        planes = _decode_planes(content)
    except (LookupError, ZeroDivisionError, struct.error) as error:
        raise ValueError("not a complete baseline picture") from error
    if len(planes) == 3:
        luma = planes[0]
        cb = planes[1] - 128
        cr = planes[2] - 128
        planes = [
            luma + 1.402 * cr,
            luma - 0.344136 * cb - 0.714136 * cr,
            luma + 1.772 * cb,
        ]
    elif len(planes) == 4:
        raise UnsupportedImageError("four-colour JPEG file")
    elif len(planes) != 1:
        raise ValueError("neither a grey nor a colour picture")
    pixels = np.stack(planes * (3 // len(planes)), axis=2)
    return np.rint(pixels).clip(0, 255).astype(np.uint8)


def _decode_planes(content: bytes) -> list[np.ndarray]:
    """Decode each component to a full-resolution plane."""
    quant_tables = {}
    huffman_tables = {}
    components = {}
    planes = {}
    size, restart_interval, offset = None, 0, 2
    while marker_match := _MARKER_PATTERN.match(content, offset):
        marker = marker_match[1][0]
        start = marker_match.end()
        if marker == _EOI:
            return [planes[comp_id] for comp_id in components]
        offset = start + struct.unpack_from(">H", content, start)[0]
        payload = content[start + 2 : offset]
        is_unsupported = marker in _UNSUPPORTED_SOF_MARKERS or (
            marker == _DQT and payload[0] >> 4 == 1
        )
        if is_unsupported and content.find(bytes([0xFF, _EOI]), offset) >= 0:
            raise UnsupportedImageError("progressive or extended JPEG file")
        if marker == _DQT:
            tables = np.frombuffer(payload, np.uint8).reshape(-1, 65)
            quant_tables.update((table[0], table[1:]) for table in tables)
        elif marker == _DHT:
            while payload:
                end = 17 + sum(payload[1:17])
                huffman_tables[payload[0]], payload = (
                    _build_huffman_table(payload[1:end]),
                    payload[end:],
                )
        elif marker == _DRI:
            (restart_interval,) = struct.unpack(">H", payload)
        elif marker == _SOF0:
            size = struct.unpack_from(">HH", payload, 1)
            for comp_id, sampling, quant_table_id in struct.iter_unpack(
                "BBB", payload[6:]
            ):
                components[comp_id] = _Component(*divmod(sampling, 16), quant_table_id)
        elif marker == _SOS:
            scan_data = _MARKER_PATTERN.split(content[offset:], maxsplit=1)[0]
            offset += len(scan_data)
            scan_tables = {
                comp_id: (
                    huffman_tables[selectors >> 4],
                    huffman_tables[16 + (selectors & 15)],
                )
                for comp_id, selectors in struct.iter_unpack("BB", payload[1:-3])
            }
            planes.update(
                _decode_scan(
                    scan_data,
                    scan_tables,
                    components,
                    quant_tables,
                    size,
                    restart_interval,
                )
            )
    raise ValueError("the file is cut short")


def _decode_scan(
    scan_data, scan_tables, components, quant_tables, size, restart_interval
):
    """Yield the ID and decoded plane of each component in a scan."""
    h_max = max(comp.across for comp in components.values())
    v_max = max(comp.down for comp in components.values())
    scan_comps = [components[comp_id] for comp_id in scan_tables]
    mcu_shapes = [
        (comp.down, comp.across) if len(scan_tables) > 1 else (1, 1)
        for comp in scan_comps
    ]
    mcu_rows = -(-size[0] * scan_comps[0].down // (8 * v_max * mcu_shapes[0][0]))
    mcu_columns = -(-size[1] * scan_comps[0].across // (8 * h_max * mcu_shapes[0][1]))
    comp_indices = np.repeat(
        range(len(scan_tables)),
        [v_blocks * h_blocks for v_blocks, h_blocks in mcu_shapes],
    )
    mcu_layout = [
        (comp_index, *list(scan_tables.values())[comp_index])
        for comp_index in comp_indices.tolist()
    ]

    n_mcus = mcu_rows * mcu_columns
    segments = _RESTART_PATTERN.split(scan_data)
    restart_interval = restart_interval or n_mcus
    coeffs = np.concatenate(
        [
            _decode_coefficients(
                segments[index], mcu_layout, min(restart_interval, n_mcus - first_mcu)
            )
            for index, first_mcu in enumerate(range(0, n_mcus, restart_interval))
        ]
    )
    for comp_index, (comp_id, comp, (v_blocks, h_blocks)) in enumerate(
        zip(scan_tables, scan_comps, mcu_shapes)
    ):
        blocks = (
            coeffs[:, comp_indices == comp_index] * quant_tables[comp.quantiser]
        ).reshape(-1, 64) @ _build_dct_basis()
        plane = blocks.reshape(
            mcu_rows, mcu_columns, v_blocks, h_blocks, 8, 8
        ).transpose(0, 2, 4, 1, 3, 5)
        # Round half up to match other decoders; uniform blocks often produce exact ties.
        samples = np.floor(plane.reshape(mcu_rows * v_blocks * 8, -1) + 128.5).clip(
            0, 255
        )
        yield comp_id, _upsample_plane(
            samples, size, v_max // comp.down, h_max // comp.across
        )


def _upsample_plane(
    plane: np.ndarray, size: tuple[int, int], v_scale: int, h_scale: int
) -> np.ndarray:
    """Crop a plane's padding and, if it was subsampled, interpolate it to the image size."""
    plane = plane[: -(-size[0] // v_scale), : -(-size[1] // h_scale)]
    if v_scale == h_scale == 1:
        return plane
    upsampled_size = len(plane) * v_scale, plane.shape[1] * h_scale
    return resample(
        plane[None], upsampled_size, triangle, (range(size[0]), range(size[1]))
    )[0]


def _decode_coefficients(segment: bytes, mcu_layout: list, n_mcus: int) -> np.ndarray:
    """Huffman-decode minimum coded units (MCUs) to ``(n_mcus, blocks, 64)`` in zigzag order."""
    data = segment.replace(b"\xff\x00", b"\xff")
    if 2 * n_mcus * len(mcu_layout) > 8 * len(data):
        raise ValueError("the pixel data is cut short")
    coeffs = np.zeros((n_mcus, len(mcu_layout), 64), np.int32)
    flat_coeffs = memoryview(coeffs.ravel())
    lookahead = _build_bit_lookahead(data)
    bit_offset = 0
    dc_predictors = [0] * len(mcu_layout)
    for start, (comp_index, table, ac_table) in zip(
        range(0, coeffs.size, 64), cycle(mcu_layout)
    ):
        block, index = flat_coeffs[start : start + 64], 0
        while index < 64:
            code_length, zero_run, n_bits = table[lookahead[bit_offset]]
            bit_offset += code_length + n_bits
            if n_bits:
                value = lookahead[bit_offset - n_bits] >> (16 - n_bits)
                block[index + zero_run] = (
                    value if value >> (n_bits - 1) else value - (1 << n_bits) + 1
                )
            elif index and zero_run < 15:
                break
            index, table = index + zero_run + 1, ac_table
        block[0] = dc_predictors[comp_index] = dc_predictors[comp_index] + block[0]
    if bit_offset > 8 * len(data):
        raise ValueError("the pixel data is cut short")
    return coeffs.astype(np.float32)


def _build_bit_lookahead(data: bytes) -> memoryview:
    """Precompute the next 16 bits at every bit offset in ``data``."""
    words = np.ndarray(len(data), ">u4", data + bytes(3), strides=1)
    return memoryview(
        (words[:, None] >> np.uint32(range(16, 8, -1))).astype(np.uint16).ravel()
    )


@lru_cache(maxsize=32)
def _build_huffman_table(definition: bytes) -> list[tuple[int, int, int]]:
    """Build a lookup table from the next 16 bits to (code length, zero run, value bit count)."""
    table = []
    for code_length, symbol in zip(
        np.repeat(range(1, 17), list(definition[:16])), definition[16:]
    ):
        table += [(int(code_length), *divmod(symbol, 16))] * (1 << (16 - code_length))
        if len(table) > 1 << 16:
            raise ValueError("a code table is damaged")
    return table


@lru_cache(maxsize=1)
def _build_dct_basis() -> np.ndarray:
    """Build the flattened 8x8 DCT basis function for each coefficient, in zigzag order."""
    basis_1d = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
    basis_1d[0] /= np.sqrt(2)
    zigzag = sorted(
        np.ndindex(8, 8), key=lambda coords: (sum(coords), coords[1 - sum(coords) % 2])
    )
    return np.float32(
        [np.outer(basis_1d[row], basis_1d[column]).ravel() for row, column in zigzag]
    )
