"""Approximate reports that use bounded-size sketches where exact results would require a full shuffle."""
