"""DataFrame operators that turn irregular ticks into features on a regular grid."""
