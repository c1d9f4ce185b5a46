"""Job steps that update warehouse tables or export reports. Each is safe to rerun after an interruption."""
