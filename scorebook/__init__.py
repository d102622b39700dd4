"""scorebook: security-incident and football reporting on Spark.

The package turns raw incident reports, match results and player match lines
into staged relations, report tables and data-quality findings, all expressed
as DataFrame transformations that Catalyst plans and Spark runs in parallel.

Layout:
    sources/    table access, declared schemas, CSV-drop parsing, report storage
    functions/  column-level helpers (exact rounding, ratios, bands, IPv4 checks)
    operators/  reusable relational building blocks (checks, latest-version merge,
                gap sessions, connected components, random-walk rank, sketches)
    plans/      the queries: staging, reports, checks, loads, refresh jobs, models
    streaming/  Structured Streaming jobs over delivered CSV lines
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
