"""Shared definitions for the built-in image decoders."""


class UnsupportedImageError(Exception):
    """A valid image requires Pillow to decode. Fails the job, since the image is not corrupt."""

    def __str__(self) -> str:
        return f"cannot decode a {self.args[0]}; install Pillow on every executor"
