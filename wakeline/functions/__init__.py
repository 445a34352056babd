"""Column expressions for racing rules and text normalisation."""

from . import racing, text

__all__ = ["racing", "text"]
