SELECT IdSubscriber AS Id FROM watch
