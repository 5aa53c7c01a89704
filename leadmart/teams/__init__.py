"""Reports for sales management: how teams and owners handle their leads."""
