"""The cleansing, reshaping, modelling and analysis jobs."""
