"""DataFrame operators of the risk-modelling flow."""
