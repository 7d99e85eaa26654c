"""Spark pipeline that loads paginated FHIR search results into versioned clinical tables and reports."""

__version__ = "0.1.0"
