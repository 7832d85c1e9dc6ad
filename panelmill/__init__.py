"""Build model-ready equity panels from raw vendor data with Spark."""

from panelmill.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
