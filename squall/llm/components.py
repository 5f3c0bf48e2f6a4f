"""Connected components and stored intermediate tables, as the corpus operators use them."""

from squall.operators.components import components, stored

__all__ = ["components", "stored"]
