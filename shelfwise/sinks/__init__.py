"""Writers: versioned tables, per-recipient outputs, CSV export and column write-back."""

from shelfwise.sinks.publish import export_csv, publish_by_recipient, publish_sheets, published_sheet, update_column
from shelfwise.sinks.versions import VersionedTable

__all__ = ["VersionedTable", "export_csv", "publish_by_recipient", "publish_sheets", "published_sheet", "update_column"]
