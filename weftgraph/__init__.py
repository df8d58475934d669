"""weftgraph: graph, knowledge-base and topic analytics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - loaders that read raw tables with declared schemas and set
                  malformed rows aside in a quarantine frame;
* ``functions`` - column expressions shared by the loaders and operators;
* ``operators`` - DataFrame-in, DataFrame-out algorithms (rollups, triple
                  patterns, PageRank, HITS, property graphs, topic similarity,
                  connected components);
* ``plans``     - whole jobs that read a folder of tables and compose
                  operators, one function per query;
* ``streaming`` - Structured Streaming jobs over arriving view-count files.
"""

__version__ = "0.1.0"
