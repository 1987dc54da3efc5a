"""Weather-station file acquisition and climate analysis as Spark jobs.

``stratus.plans`` holds the jobs, each a function of a session and a data
folder returning a DataFrame; ``stratus.operators`` and ``stratus.sources``
hold the DataFrame operators they are built from; ``stratus.streaming`` keeps
the results fresh as archives and listing pages arrive.
"""

__version__ = "0.1.0"
