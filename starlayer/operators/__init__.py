"""DataFrame-to-DataFrame building blocks: standardize, keys, dimensions, lookups,
latest-row selection, top-k, calendar, graph components and hierarchies."""
