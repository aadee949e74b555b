"""DataFrame transformations that conform entities and events from the three feeds to common schemas."""
