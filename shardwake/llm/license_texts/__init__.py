"""Unmodified full texts of the long licenses, each stored in a file named after its SPDX identifier."""

from importlib.resources import files

FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(files(__name__).iterdir(), key=lambda file: file.name)
    if file.name.endswith(".txt")
}
