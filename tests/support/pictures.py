"""Reference PNG codec and image transforms, written for readability rather than speed."""

import struct
import zlib
from functools import cache

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
MEAN = np.array([0.485, 0.456, 0.406])
STD = np.array([0.229, 0.224, 0.225])


def build_chunk(chunk_type, body):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def predict(filter_type, left, up, upper_left):
    if filter_type < 4:
        return (0, left, up, (left + up) // 2)[filter_type]
    return min(
        (left, up, upper_left),
        key=lambda neighbour: abs(left + up - upper_left - neighbour),
    )


def build_png(height, width, colour, raw, palette=None, chunk_bytes=1 << 20):
    compressed = zlib.compress(raw)
    chunks = [
        build_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0))
    ]
    chunks += [build_chunk(b"tEXt", b"Title\0a flower")]
    chunks += (
        [] if palette is None else [build_chunk(b"PLTE", np.uint8(palette).tobytes())]
    )
    for offset in range(0, len(compressed), chunk_bytes):
        chunks.append(build_chunk(b"IDAT", compressed[offset : offset + chunk_bytes]))
    return SIGNATURE + b"".join(chunks) + build_chunk(b"IEND", b"")


def encode_png(samples, colour=2, filters=(0,), **options):
    height, width, channels = samples.shape
    raw = bytearray()
    prev_row = [0] * ((width + 1) * channels)
    for y in range(height):
        filter_type = filters[y % len(filters)]
        row = [0] * channels + samples[y].ravel().tolist()
        raw.append(filter_type)
        for i in range(channels, len(row)):
            predicted = predict(
                filter_type, row[i - channels], prev_row[i], prev_row[i - channels]
            )
            raw.append((row[i] - predicted) % 256)
        prev_row = row
    return build_png(height, width, colour, bytes(raw), **options)


def to_rgb(samples, colour, palette=None):
    if colour == 3:
        return np.uint8(palette)[samples[:, :, 0]]
    return samples[:, :, [0, 1, 2] if colour in (2, 6) else [0, 0, 0]]


@cache
def decode_png(content):
    """Return RGB pixels, or None if the content is not a valid PNG."""
    if not content or not content.startswith(SIGNATURE):
        return None
    try:
        offset, chunks = 8, {}
        while b"IEND" not in chunks:
            length, chunk_type = struct.unpack_from(">I4s", content, offset)
            body = content[offset + 8 : offset + 8 + length]
            if build_chunk(chunk_type, body) != content[offset : offset + 12 + length]:
                return None
            chunks[chunk_type], offset = (
                chunks.get(chunk_type, b"") + body,
                offset + 12 + length,
            )
        width, height, _, colour = struct.unpack_from(">IIBB", chunks[b"IHDR"])
        channels = SAMPLES_PER_PIXEL[colour]
        raw = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        rows = [[0] * ((width + 1) * channels)]
        for filter_type, *row in raw.reshape(height, 1 + width * channels).tolist():
            row, prev_row = [0] * channels + row, rows[-1]
            for i in range(channels, len(row)) if filter_type else ():
                row[i] = (
                    row[i]
                    + predict(
                        filter_type,
                        row[i - channels],
                        prev_row[i],
                        prev_row[i - channels],
                    )
                ) % 256
            rows.append(row)
    except (struct.error, zlib.error, ValueError):
        return None
    samples = np.uint8(rows).reshape(height + 1, width + 1, channels)[1:, 1:]
    return to_rgb(
        samples,
        colour,
        np.frombuffer(chunks.get(b"PLTE", b""), np.uint8).reshape(-1, 3),
    )


def triangle_kernel(t):
    return max(0.0, 1 - abs(t))


def cubic_kernel(t, a=-0.5):
    t = abs(t)
    if t <= 1:
        return (a + 2) * t**3 - (a + 3) * t**2 + 1
    return a * t**3 - 5 * a * t**2 + 8 * a * t - 4 * a if t < 2 else 0.0


@cache
def compute_axis_weights(old, new, kernel):
    scale = old / new
    centres = [(i + 0.5) * scale for i in range(new)]
    weights = [
        [kernel((j + 0.5 - centre) / max(1, scale)) for j in range(old)]
        for centre in centres
    ]
    return np.array(weights) / np.sum(weights, axis=1, keepdims=True)


def resize_unrounded(pixels, height, width, kernel):
    row_weights = compute_axis_weights(pixels.shape[0], height, kernel)
    col_weights = compute_axis_weights(pixels.shape[1], width, kernel)
    return np.dstack(
        [row_weights @ pixels[:, :, c] @ col_weights.T for c in range(3)]
    ).clip(0, 255)


def resize(pixels, height, width, kernel):
    return np.rint(resize_unrounded(pixels, height, width, kernel))


def resize_short_side(pixels):
    height, width, _ = pixels.shape
    short_side = min(height, width)
    return resize(
        pixels, 256 * height // short_side, 256 * width // short_side, triangle_kernel
    )


def crop_and_resize(pixels, top, left, height, width):
    assert top >= 0 and left >= 0 and height > 0 and width > 0
    assert top + height <= pixels.shape[0] and left + width <= pixels.shape[1]
    return resize(
        pixels[top : top + height, left : left + width], 224, 224, triangle_kernel
    )


def get_crop_box(row):
    return [row[f"box_{field}"] for field in ("top", "left", "height", "width")]


def standardise(pixels):
    return (pixels / 255 - MEAN) / STD


def to_train_tensor(pixels, box, flipped):
    return standardise(crop_and_resize(pixels, *box))[:, :: -1 if flipped else 1]


def to_eval_tensor(pixels):
    resized = resize_short_side(pixels)
    top, left = (int(np.rint((side - 224) / 2)) for side in resized.shape[:2])
    return standardise(resized[top : top + 224, left : left + 224])


def to_hwc_tensor(pixels):
    return resize(pixels, 224, 224, cubic_kernel) / 127.5 - 1


def compute_image_stats(image, statistic, extra=0):
    height, width, _ = image.shape
    slices = dict(zip("rgb", np.moveaxis(image, 2, 0)))
    slices |= {
        "top": image[: (height + extra) // 2],
        "left": image[:, : (width + extra) // 2],
    }
    aggregate = (
        np.mean if statistic == "mean" else lambda x: np.sqrt(np.mean(np.square(x)))
    )
    return {
        f"{statistic}_{name}": float(aggregate(values))
        for name, values in slices.items()
    }


def compute_pooled_features(tensor, layer_rows, network):
    layers = (row for row in layer_rows if row["network"] == network)
    for layer in sorted(layers, key=lambda row: row["layer"]):
        k = layer["kernel"]
        weights = np.reshape(
            layer["weights"], (layer["out_channels"], k, k, layer["in_channels"])
        )
        conv_output = sum(
            tensor[i::k, j::k] @ weights[:, i, j].T for i in range(k) for j in range(k)
        )
        tensor = np.maximum(0, conv_output + layer["bias"])
    return tensor.mean(axis=(0, 1))


def classify(pixels, layer_rows, params, labels):
    """Return the label and confidence predicted by the channel-first model."""
    logits = (
        params
        @ np.r_[compute_pooled_features(to_eval_tensor(pixels), layer_rows, "chw"), 1]
    )
    return labels[logits.argmax()], float(
        np.exp(logits.max() - np.logaddexp.reduce(logits))
    )
