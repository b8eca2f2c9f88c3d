FROM ${downloads} WHERE step = (SELECT max(step) FROM ${runs})
