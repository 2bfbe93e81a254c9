"""Reusable DataFrame operators: checked dimension joins, scalable ranks and
quantiles, share pivots, top-k marking."""
