"""Column expressions for log fields; see :mod:`.firewall` and :mod:`.access`."""

from . import access, firewall

__all__ = ["access", "firewall"]
