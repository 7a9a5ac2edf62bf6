"""caligus: Spark jobs that validate sea-lice accumulation models against field observations.

The package admits data submissions listed in an object store, checks their RDF
manifests, turns uploaded sampling and forcing tables into count distributions and
exposures, calibrates an accumulation model for every sampling file in parallel,
scores it by earth mover's distance and publishes results, provenance, a report
and a run ledger.

Layout:
    sources    readers for the stored tables, uploaded CSV rows, Turtle and N-Triples
    functions  Column expressions (cell parsing, names, checksums, times)
    operators  keyed DataFrame -> DataFrame operators
    plans      whole jobs that take (spark, data_dir)
    streaming  Structured Streaming versions of intake and processing
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value so Python tasks on executors need no install."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
