"""Readers of source collections and the warehouse they load into."""

from starloom.sources.documents import SourceCatalog, scan_documents
from starloom.sources.warehouse import Warehouse, align_schema

__all__ = ["SourceCatalog", "Warehouse", "align_schema", "scan_documents"]
