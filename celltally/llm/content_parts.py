"""Typed content parts of a chat message, and visitors that convert them to column expressions."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, lit, struct, when

# Every part has a `type`. Fields that don't apply to that type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a part struct: `text` (text), `image` (uri, width, height), `audio` (uri, seconds) or `document` (uri, pages)."""
    values = {"type": lit(part_type), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Base visitor that builds a single column expression dispatching on the part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. An unknown or null type is treated as a document if it has a `uri`, else as text."""
        part_type = part["type"]
        is_attachment = ~part_type.eqNullSafe("text") & part["uri"].isNotNull()
        return (
            when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when((part_type == "document") | is_attachment, self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Return the expression for a text part."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Return the expression for an image part."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Return the expression for an audio part."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Return the expression for a document part."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part to its `type`, `text`, `uri` and the number of `tokens` a model's encoder expands it to.

    An image uses one token per patch. An unknown, zero or negative size defaults to `default_side` pixels, one second
    or one page.
    """

    patch_pixels: int = 28
    default_side: int = 448
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return _build_flat_part(
            "text", coalesce(part["text"], lit("")), lit(None), lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        dimensions = (
            _size_or_default(part[field], self.default_side)
            for field in ("width", "height")
        )
        patch_cols, patch_rows = (
            ceil(pixels / self.patch_pixels) for pixels in dimensions
        )
        return _build_flat_part(
            "image", lit(None), part["uri"], patch_cols * patch_rows
        )

    def visit_audio(self, part: Column) -> Column:
        return _build_flat_part(
            "audio",
            lit(None),
            part["uri"],
            ceil(_size_or_default(part["seconds"], 1) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return _build_flat_part(
            "document",
            lit(None),
            part["uri"],
            _size_or_default(part["pages"], 1).cast("long") * self.tokens_per_page,
        )


def _size_or_default(value: Column, default: int) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(default)


def _build_flat_part(
    part_type: str, text: Column, uri: Column, tokens: Column
) -> Column:
    return struct(lit(part_type), text, uri, tokens).cast(
        "struct<type string, text string, uri string, tokens long>"
    )
