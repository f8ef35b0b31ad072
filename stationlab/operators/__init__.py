"""DataFrame-to-DataFrame building blocks of the jobs: observations, stations, quality,
rainfall, temperature and daily series, sketches, spatial search, clustering, the
gap-fill model and delivery upserts."""
