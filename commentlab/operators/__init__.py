"""DataFrame -> DataFrame operators of the labelling and modelling jobs."""
