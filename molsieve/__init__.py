"""molsieve: Spark jobs that prepare molecular training sets and analyse generative-model runs.

Molecules are SMILES text held in DataFrame columns. Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function, so jobs compose with
``DataFrame.transform`` and stay on the executors; only sinks and job functions
in :mod:`molsieve.plans` run actions.
"""

__version__ = "0.1.0"
