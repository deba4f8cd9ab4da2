"""Data quality audits of the feeds and the sensors that produce them."""
