"""Image column operators: decoding, validation, resizing, augmentation and tensor conversion.

A decoded image is hundreds of times larger than its file, so a job declares its ``steps`` and
``outputs``, and ``map_pictures`` runs them in a single stage that returns only those outputs to
Spark. Decoded pixels are never shuffled.
"""
