"""DataFrame -> DataFrame operators; the jobs in ``reelrank.plans`` chain them."""
