"""Tables and graphs that the corpus operators share with the rest of the library."""

from pantry.operators.graph import connected_components
from pantry.session import discard, stored

__all__ = ["connected_components", "discard", "stored"]
