"""DataFrame-to-DataFrame jobs of the delivery-promise load and its reports."""
