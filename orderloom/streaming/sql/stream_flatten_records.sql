-- Once it has caught up, the stream gives the batch result.
${orderloom.plans.flatten_orders}
