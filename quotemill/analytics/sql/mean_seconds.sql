-- Aggregate: the mean execution time, rounded once in whole hundredths.
(((sum(execution_time) * 20000)::HUGEINT + 100 * count(execution_time))
  // (200 * count(execution_time)) * 0.01)::DECIMAL(10, 2)
