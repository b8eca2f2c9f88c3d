WITH observed AS ${downloads}
FROM ${versions_of_observed}
