"""DataFrame transformations that build the inventory and the failed-login log from raw events."""
