"""User behavior jobs: popular items, cart-to-purchase joins and recommendations."""
