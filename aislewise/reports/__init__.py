"""Read-only audits and analyses of the sources and the warehouse."""
