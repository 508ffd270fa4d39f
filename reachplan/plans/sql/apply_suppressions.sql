@statused_queue@
